SELECT * EXCLUDE (layer) FROM {{ ref('sales_model') }}
