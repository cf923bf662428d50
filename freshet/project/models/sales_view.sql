-- Each sale with its store, its item and the margin made on it.
SELECT sale.transaction_id, sale.trans_date, sale.sale_price, sale.store_id,
       store.city, store.state, store.region,
       item.category, item.vendor, item.cost,
       sale.sale_price - item.cost AS gross_margin
FROM {{ ref('sales_transactions') }} AS sale
JOIN {{ ref('stores') }} AS store ON store.id = sale.store_id
JOIN {{ ref('item_catalog') }} AS item ON item.id = sale.item_id
