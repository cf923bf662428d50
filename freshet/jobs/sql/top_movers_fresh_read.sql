SELECT * FROM {{ ref('current_ranking') }}
