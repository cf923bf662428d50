SELECT DISTINCT * EXCLUDE (notes), snapshot_id > ALL (
    SELECT source_snapshot_id FROM model_runs WHERE model_name = 'denorm_ticker' AND source_table = 'symbols_meta'
) AS is_hot
FROM symbols_meta
