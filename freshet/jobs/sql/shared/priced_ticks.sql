SELECT * FROM {{ ref('keyed_ticks') }} WHERE last_price IS NOT NULL
