SELECT * FROM {{ ref('ticks') }} WHERE symbol IS NOT NULL AND event_time IS NOT NULL
