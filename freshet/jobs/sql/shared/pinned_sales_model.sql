WITH pins AS {{ ref('pins') }},
sale AS (
    SELECT * FROM sales_transactions JOIN pins ON table_name = 'sales_transactions' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY instant, transaction_id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), store AS (
    SELECT * FROM stores JOIN pins ON table_name = 'stores' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY instant, id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), item AS (
    SELECT * FROM item_catalog JOIN pins ON table_name = 'item_catalog' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY instant, id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
)
SELECT sale.instant, region, sale_price, sale_price - cost AS gross_margin
FROM sale
JOIN store ON store.instant = sale.instant AND store.id = sale.store_id
JOIN item ON item.instant = sale.instant AND item.id = sale.item_id
