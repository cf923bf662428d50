WITH touched AS (
    SELECT store_id, date_trunc('month', trans_date)::DATE AS trans_month
    FROM (SELECT * FROM {{ ref('cold_sales') }} UNION ALL SELECT * FROM {{ ref('current_sales') }})
    WHERE transaction_id IN (SELECT transaction_id FROM {{ ref('sales_log') }} WHERE is_hot)
), totals AS (
    SELECT store_id, date_trunc('month', trans_date)::DATE AS trans_month, count(*) AS sale_count,
           count(DISTINCT item_id) AS distinct_items, round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue,
           max(sale_price) AS max_price
    FROM {{ ref('current_sales') }}
    GROUP BY ALL
)
SELECT *, if(EXISTS (
    SELECT 1 FROM touched
    WHERE touched.store_id IS NOT DISTINCT FROM totals.store_id
      AND touched.trans_month IS NOT DISTINCT FROM totals.trans_month
), 'hot', 'cold') AS layer
FROM totals
