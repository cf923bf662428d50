SELECT sale.transaction_id, sale.trans_date, sale.sale_price, sale.store_id, store.city, store.state, store.region,
       item.category, item.vendor, item.cost, sale.sale_price - item.cost AS gross_margin
FROM {{ ref('cold_sales') }} AS sale
JOIN {{ ref('cold_stores') }} AS store ON store.id = sale.store_id
JOIN {{ ref('cold_items') }} AS item ON item.id = sale.item_id
