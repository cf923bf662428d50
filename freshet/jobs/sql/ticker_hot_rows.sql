SELECT tick_id, symbol, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
       quote_volume_24h, num_trades_24h, event_time, snapshot_id
FROM {{ ref('ticks') }}
WHERE hot_for_movers AND snapshot_id <= (SELECT max(snapshot_id) FROM snapshot_log WHERE table_name = 'ticker')
