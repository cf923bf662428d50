SELECT DISTINCT *, snapshot_id > ALL (
    SELECT source_snapshot_id FROM model_runs WHERE model_name = 'denorm_ticker' AND source_table = 'exchanges'
) AS is_hot
FROM exchanges
