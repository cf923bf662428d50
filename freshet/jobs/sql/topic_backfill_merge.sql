SELECT * EXCLUDE (msg_partition, msg_offset, sent_at)
FROM {{ ref('keyed_messages') }} ANTI JOIN ticker USING (symbol, event_time)
QUALIFY row_number() OVER (
    PARTITION BY symbol, event_time ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC
) = 1
