SELECT symbol, event_time, last_price, price_change_pct, quote_volume_24h, origin
FROM (
    SELECT *, 'topic' AS origin FROM {{ ref('keyed_messages') }}
    UNION ALL BY NAME
    SELECT *, 'table' AS origin FROM {{ ref('keyed_ticks') }}
)
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY event_time DESC, origin = 'topic' DESC, sent_at DESC, msg_partition DESC, msg_offset DESC, tick_id DESC
) = 1
