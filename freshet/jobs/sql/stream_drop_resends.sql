SELECT * EXCLUDE (msg_partition, msg_offset, sent_at) FROM {{ ref('keyed_messages') }}
QUALIFY coalesce(sent_at > INTERVAL 24 HOUR + lag(sent_at) OVER (
    PARTITION BY symbol, event_time, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
                 quote_volume_24h, num_trades_24h
    ORDER BY sent_at
), true)
