SELECT transaction_id, sale_price, item_id, trans_date, store_id, city, region, category, cost,
       if(sale.is_hot, 'hot', 'cold') AS layer
FROM {{ ref('current_sales') }} AS sale
JOIN {{ ref('cold_items') }} AS item ON item.id = sale.item_id
LEFT JOIN {{ ref('cold_stores') }} AS store ON store.id = sale.store_id
