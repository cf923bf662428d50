SELECT transaction_id, sale_price, item_id, trans_date, store_id, region, category, cost,
       sale_price - cost AS gross_margin
FROM {{ ref('current_sales') }} AS sale
LEFT JOIN {{ ref('current_stores') }} AS store ON store.id = sale.store_id
LEFT JOIN {{ ref('current_items') }} AS item ON item.id = sale.item_id
