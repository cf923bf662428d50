WITH paid AS (
    SELECT transaction_id, sum(amount::DECIMAL(28, 6)) AS paid FROM (SELECT DISTINCT * FROM sale_payments) GROUP BY ALL
), balances AS (
    SELECT *, round(sale_price::DECIMAL(28, 6) - coalesce(paid, 0), 2) AS balance
    FROM {{ ref('sales_model') }} LEFT JOIN paid USING (transaction_id)
)
SELECT store_id, date_trunc('month', trans_date)::DATE AS trans_month, count(*) AS sale_count,
       round(coalesce(sum(sale_price::DECIMAL(28, 6)), 0), 2)::DOUBLE AS revenue,
       count(*) FILTER (balance > 0) AS open_sales,
       coalesce(sum(balance) FILTER (balance > 0), 0)::DOUBLE AS outstanding
FROM balances
GROUP BY ALL
