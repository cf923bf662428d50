WITH RECURSIVE reached (model_name, source_table, source_snapshot_id, depth)
USING KEY (model_name, source_table, source_snapshot_id) AS (
    SELECT model_name, source_table, source_snapshot_id, 1
    FROM model_runs
    QUALIFY result_snapshot_id = max(result_snapshot_id) OVER (PARTITION BY model_name)
    UNION
    SELECT reached.model_name, run.source_table, run.source_snapshot_id, depth + 1
    FROM reached
    JOIN model_runs AS run
        ON run.model_name = reached.source_table AND run.result_snapshot_id = reached.source_snapshot_id
    ANTI JOIN recurring.reached AS known ON known.model_name = reached.model_name
        AND known.source_table = run.source_table AND known.source_snapshot_id = run.source_snapshot_id
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM model_runs AS run
    WHERE run.model_name = reached.source_table AND run.result_snapshot_id = reached.source_snapshot_id
) AS is_base
FROM reached
