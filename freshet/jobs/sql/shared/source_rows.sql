SELECT 'ticker' AS table_name, snapshot_id, NULL AS op FROM ticker
UNION ALL SELECT 'sale_payments', snapshot_id, NULL FROM sale_payments
UNION ALL SELECT 'exchanges', snapshot_id, op FROM exchanges
UNION ALL SELECT 'symbols_meta', snapshot_id, op FROM symbols_meta
UNION ALL SELECT 'sales_transactions', snapshot_id, op FROM sales_transactions
UNION ALL SELECT 'stores', snapshot_id, op FROM stores
UNION ALL SELECT 'item_catalog', snapshot_id, op FROM item_catalog
