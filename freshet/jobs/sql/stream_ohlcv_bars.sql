SELECT * FROM {{ ref('minute_bars') }}
