SELECT DISTINCT model_name, input_name, (
    SELECT max(source_snapshot_id) FROM model_runs AS run
    WHERE run.model_name = declared.model_name AND run.source_table = declared.input_name
) AS mark
FROM model_refs AS declared
