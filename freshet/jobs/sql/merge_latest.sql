SELECT tick_id, symbol, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
       quote_volume_24h, num_trades_24h, event_time, if(hot_for_movers, 'hot', 'cold') AS layer
FROM {{ ref('latest_ticks') }}
