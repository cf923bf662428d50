SELECT * FROM {{ ref('movers') }}
