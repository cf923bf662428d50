SELECT city, category, trans_date, count(*) AS sale_count, count(DISTINCT item_id) AS distinct_items,
       round(sum(sale_price::DECIMAL(28, 6)), 2)::DOUBLE AS revenue,
       round(sum((sale_price - cost)::DECIMAL(28, 6)), 2)::DOUBLE AS margin
FROM {{ ref('current_sales') }} AS sale
JOIN {{ ref('current_items') }} AS item ON item.id = sale.item_id
LEFT JOIN {{ ref('current_stores') }} AS store ON store.id = sale.store_id
GROUP BY ALL
