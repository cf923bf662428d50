SELECT * FROM {{ ref('latest_quotes') }}
