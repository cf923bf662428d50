SELECT region, (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, category))::INTEGER AS rank_no,
       category, sale_count, revenue, margin
FROM (
    SELECT region, category, count(*) AS sale_count,
           round(sum(coalesce(sale_price, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS revenue,
           round(sum(coalesce(gross_margin, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS margin
    FROM {{ ref('sales_model') }}
    GROUP BY ALL
)
QUALIFY rank_no <= 3
