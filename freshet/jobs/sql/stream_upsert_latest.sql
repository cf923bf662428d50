SELECT * EXCLUDE (msg_partition, msg_offset, sent_at)
FROM {{ ref('keyed_messages') }}
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, sent_at DESC, msg_partition DESC, msg_offset DESC
) = 1
