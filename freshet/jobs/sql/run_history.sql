WITH run AS (
    SELECT *, lag(source_snapshot_id) OVER (PARTITION BY model_name, source_table ORDER BY materialized_at, run_id)
        AS previous_snapshot_id
    FROM model_runs
)
SELECT run.*, count(snapshot_id) AS snapshots_consumed, min(committed_at) AS oldest_change_at
FROM run
LEFT JOIN snapshot_log ON table_name = source_table AND snapshot_id <= source_snapshot_id
    AND snapshot_id > coalesce(previous_snapshot_id, -9223372036854775808)
GROUP BY ALL
