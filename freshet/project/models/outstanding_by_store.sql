-- Revenue and money outstanding per store and month.
WITH owed AS (
    SELECT store_id, trans_month, count(*) AS open_sales, sum(balance) AS outstanding
    FROM {{ ref('open_sales') }}
    GROUP BY ALL
)
SELECT sold.store_id, sold.trans_month, sold.sale_count, double(round(sold.revenue, 2)) AS revenue,
       coalesce(owed.open_sales, 0) AS open_sales, double(coalesce(owed.outstanding, 0)) AS outstanding
FROM {{ ref('store_revenue') }} AS sold
LEFT JOIN owed ON owed.store_id <=> sold.store_id AND owed.trans_month <=> sold.trans_month
