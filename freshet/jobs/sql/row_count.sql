SELECT 'feed_frames' AS table_name, count(*) AS row_count FROM feed_frames
UNION ALL SELECT 'ticker_messages', count(*) FROM ticker_messages
UNION ALL SELECT 'ticker', count(*) FROM ticker
UNION ALL SELECT 'exchanges', count(*) FROM exchanges
UNION ALL SELECT 'symbols_meta', count(*) FROM symbols_meta
UNION ALL SELECT 'sales_transactions', count(*) FROM sales_transactions
UNION ALL SELECT 'sale_payments', count(*) FROM sale_payments
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'item_catalog', count(*) FROM item_catalog
UNION ALL SELECT 'snapshot_log', count(*) FROM snapshot_log
UNION ALL SELECT 'model_refs', count(*) FROM model_refs
UNION ALL SELECT 'model_runs', count(*) FROM model_runs
