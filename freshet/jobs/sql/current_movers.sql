SELECT * EXCLUDE (layer) FROM {{ ref('current_ranking') }}
