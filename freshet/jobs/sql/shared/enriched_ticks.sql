SELECT tick.symbol, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h, quote_volume_24h,
       num_trades_24h, event_time, exchange_id, exchange_name, asset_name, sector,
       if(tick.hot_for_denorm OR pair.is_hot OR exchange_id IN (SELECT id FROM {{ ref('exchanges_log') }} WHERE is_hot),
          'hot', 'cold') AS layer
FROM {{ ref('unique_ticks') }} AS tick
JOIN {{ ref('current_symbols') }} AS pair ON pair.symbol = tick.symbol
LEFT JOIN {{ ref('current_exchanges') }} AS venue ON venue.id = tick.exchange_id
