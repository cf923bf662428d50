SELECT old.transaction_id, old.sale_price, old.item_id, old.trans_date, old.store_id,
       CASE WHEN new.transaction_id IS NULL THEN 'sale_voided'
            WHEN old.store_id IS DISTINCT FROM new.store_id OR old.item_id IS DISTINCT FROM new.item_id
                THEN 'sale_moved'
            WHEN old.store_id NOT IN (SELECT id FROM {{ ref('current_stores') }}) THEN 'store_deleted'
            ELSE 'item_deleted' END AS reason
FROM {{ ref('cold_sales') }} AS old
LEFT JOIN {{ ref('current_sales') }} AS new ON new.transaction_id = old.transaction_id
WHERE old.transaction_id IN (
    SELECT transaction_id FROM {{ ref('cold_sales_model') }} EXCEPT SELECT transaction_id FROM {{ ref('sales_model') }}
)
