WITH compared AS (
    SELECT transaction_id, item_id,
           if(old.op <> 'delete', {'cost': old.cost, 'vendor': old.vendor, 'category': old.category}, NULL) AS was,
           if(new.id IS NOT NULL, {'cost': new.cost, 'vendor': new.vendor, 'category': new.category}, NULL) AS became
    FROM {{ ref('current_sales') }} AS sale
    ASOF LEFT JOIN {{ ref('items_log') }} AS old ON old.id = sale.item_id AND old.snapshot_id <= sale.snapshot_id
    LEFT JOIN {{ ref('current_items') }} AS new ON new.id = sale.item_id
)
SELECT transaction_id, item_id,
       CASE WHEN was IS NULL THEN 'item_arrived' WHEN became IS NULL THEN 'item_deleted'
            ELSE 'item_changed' END AS drift,
       was.cost AS cost_on_arrival, became.cost AS cost_now
FROM compared
WHERE was IS DISTINCT FROM became
