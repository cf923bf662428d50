SELECT * FROM {{ ref('enriched_ticks') }}
