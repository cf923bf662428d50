SELECT * FROM {{ ref('message_ticks') }} WHERE symbol IS NOT NULL AND event_time IS NOT NULL
