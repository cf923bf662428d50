SELECT * FROM {{ ref('sales_model') }}
