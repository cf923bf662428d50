WITH old AS {{ ref('cold_sales_model') }},
new AS (SELECT * EXCLUDE (layer) FROM {{ ref('sales_model') }})
SELECT *, 'delete' AS change_type FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT *, 'insert' FROM (FROM new EXCEPT FROM old)
