WITH versions AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM {{ ref('sales_log') }} WHERE is_hot) AS changed
    FROM (
        SELECT *, false AS is_current FROM {{ ref('cold_sales') }}
        UNION ALL
        SELECT *, true FROM {{ ref('current_sales') }}
    )
)
SELECT date_trunc('month', trans_date)::DATE AS trans_month,
       CASE WHEN NOT bool_or(is_current) THEN 'dropped' WHEN bool_and(is_current) THEN 'created'
            WHEN bool_or(changed) THEN 'rewritten' ELSE 'kept' END AS outcome,
       count(*) FILTER (is_current) AS row_count,
       round(sum(sale_price::DECIMAL(28, 6)) FILTER (is_current), 2)::DOUBLE AS revenue
FROM versions
GROUP BY trans_month
