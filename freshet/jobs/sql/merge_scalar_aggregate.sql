SELECT stage, count(transaction_id) AS sale_count, count(DISTINCT item_id) AS distinct_items,
       round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue, min(sale_price) AS min_price,
       max(sale_price) AS max_price, median(sale_price) AS median_price,
       stage = 'after' AND EXISTS (SELECT 1 FROM {{ ref('sales_log') }} WHERE is_hot) AS recomputed
FROM (SELECT unnest(['before', 'after']) AS stage)
LEFT JOIN (
    SELECT 'before' AS stage, * FROM {{ ref('cold_sales') }}
    UNION ALL
    SELECT 'after', * FROM {{ ref('current_sales') }}
) USING (stage)
GROUP BY stage
