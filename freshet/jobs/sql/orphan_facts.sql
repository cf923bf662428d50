WITH sale AS {{ ref('current_sales') }},
failures AS (
    SELECT transaction_id, 'stores' AS dimension_name, store_id AS dimension_id,
           store_id IN (SELECT id FROM stores) AS was_known, sale_price
    FROM sale ANTI JOIN {{ ref('current_stores') }} AS store ON store.id = sale.store_id
    UNION ALL
    SELECT transaction_id, 'item_catalog', item_id, item_id IN (SELECT id FROM item_catalog), sale_price
    FROM sale ANTI JOIN {{ ref('current_items') }} AS item ON item.id = sale.item_id
)
SELECT transaction_id, dimension_name, dimension_id,
       CASE WHEN dimension_id IS NULL THEN 'null_key' WHEN was_known THEN 'deleted' ELSE 'unknown' END AS reason,
       sale_price
FROM failures
