SELECT * EXCLUDE (layer) FROM {{ ref('enriched_ticks') }}
