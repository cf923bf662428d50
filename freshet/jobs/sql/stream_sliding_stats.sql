SELECT * FROM {{ ref('sliding_windows') }}
