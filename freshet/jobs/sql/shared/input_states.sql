SELECT *,
       (SELECT count(*) FROM snapshot_log WHERE table_name = input_name AND (mark IS NULL OR snapshot_id > mark))
           AS pending,
       (SELECT schema_json FROM snapshot_log WHERE table_name = input_name AND snapshot_id = mark)
           <> (SELECT arg_max(schema_json, snapshot_id) FROM snapshot_log WHERE table_name = input_name)
           AS schema_changed
FROM {{ ref('marked_inputs') }}
