-- Sales and their exact revenue per store and month.
SELECT store_id, trunc(trans_date, 'month') AS trans_month,
       count(*) AS sale_count, coalesce(sum(sale_price::DECIMAL(28, 6)), 0) AS revenue
FROM {{ ref('sales_view') }}
GROUP BY ALL
