SELECT instant AS as_of, region, count(*) AS sale_count, round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue,
       round(sum(gross_margin::DECIMAL(28, 6)), 2)::DOUBLE AS margin
FROM {{ ref('pinned_sales_model') }}
WHERE instant NOT IN {{ ref('run_times') }}
GROUP BY ALL
