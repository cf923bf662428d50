SELECT DISTINCT *, snapshot_id > ALL (
    SELECT source_snapshot_id FROM model_runs WHERE model_name = 'sales_view' AND source_table = 'sales_transactions'
) AS is_hot
FROM sales_transactions
