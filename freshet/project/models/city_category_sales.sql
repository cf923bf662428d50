-- Daily sales per city and category. A sale needs a known item; its store is optional.
SELECT store.city, item.category, sale.trans_date,
       count(*) AS sale_count,
       count(DISTINCT sale.item_id) AS distinct_items,
       double(round(sum(sale.sale_price::DECIMAL(28, 6)), 2)) AS revenue,
       double(round(sum(sale.sale_price::DECIMAL(28, 6) - item.cost::DECIMAL(28, 6)), 2)) AS margin
FROM {{ ref('sales_transactions') }} AS sale
LEFT JOIN {{ ref('stores') }} AS store ON store.id = sale.store_id
JOIN {{ ref('item_catalog') }} AS item ON item.id = sale.item_id
GROUP BY ALL
