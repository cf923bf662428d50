SELECT 'sales_transactions' AS table_name, date_trunc('month', trans_date)::DATE AS trans_month,
       count(*) AS row_count, round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue
FROM {{ ref('current_sales') }}
GROUP BY ALL
UNION ALL SELECT 'stores', NULL, count(*), NULL FROM {{ ref('current_stores') }}
UNION ALL SELECT 'item_catalog', NULL, count(*), NULL FROM {{ ref('current_items') }}
