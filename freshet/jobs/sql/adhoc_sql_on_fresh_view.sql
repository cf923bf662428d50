SELECT vendor, date_trunc('month', trans_date)::DATE AS trans_month, count(*) AS sale_count,
       count(DISTINCT store_id) AS store_count, count(*) FILTER (gross_margin < 0) AS loss_count,
       round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue,
       round(sum(gross_margin::DECIMAL(28, 6)), 2)::DOUBLE AS margin
FROM {{ ref('sales_model') }}
GROUP BY ALL
