SELECT * FROM {{ ref('keyed_ticks') }}
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY snapshot_id DESC, tick_id DESC) = 1
