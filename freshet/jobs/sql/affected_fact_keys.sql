SELECT transaction_id, store_id, item_id,
       coalesce(store_id IN (SELECT id FROM {{ ref('stores_log') }} WHERE is_hot), false) AS via_store,
       coalesce(item_id IN (SELECT id FROM {{ ref('items_log') }} WHERE is_hot), false) AS via_item
FROM {{ ref('cold_sales') }}
WHERE via_store OR via_item
