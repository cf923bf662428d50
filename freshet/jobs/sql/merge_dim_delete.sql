SELECT transaction_id, sale_price, store_id,
       if(kept.id IS NULL, NULL, store.city) AS city, if(kept.id IS NULL, NULL, store.region) AS region, category,
       store.id IS NOT NULL AND kept.id IS NULL AS store_deleted
FROM {{ ref('cold_sales') }} AS sale
JOIN {{ ref('cold_items') }} AS item ON item.id = sale.item_id
LEFT JOIN {{ ref('cold_stores') }} AS store ON store.id = sale.store_id
LEFT JOIN {{ ref('current_stores') }} AS kept ON kept.id = store.id
WHERE item.id IN (SELECT id FROM {{ ref('current_items') }})
