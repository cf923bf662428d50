SELECT sale.transaction_id, sale.trans_date, sale.sale_price, sale.store_id, store.city, store.state, store.region,
       item.category, item.vendor, item.cost, sale.sale_price - item.cost AS gross_margin,
       if(sale.is_hot OR store.is_hot OR item.is_hot, 'hot', 'cold') AS layer
FROM {{ ref('current_sales') }} AS sale
JOIN {{ ref('current_stores') }} AS store ON store.id = sale.store_id
JOIN {{ ref('current_items') }} AS item ON item.id = sale.item_id
