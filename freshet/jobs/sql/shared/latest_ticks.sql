SELECT * FROM {{ ref('keyed_ticks') }}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC) = 1
