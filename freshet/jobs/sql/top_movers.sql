SELECT * EXCLUDE (tick_id, layer) FROM {{ ref('all_time_ranking') }}
