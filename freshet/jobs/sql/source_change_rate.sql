SELECT model_name, source_table, mark AS mark_snapshot_id, count(*) FILTER (snapshot_id > mark) AS hot_rows,
       count(*) FILTER (snapshot_id <= mark) AS cold_rows, 100 * hot_rows / nullif(cold_rows, 0) AS change_pct
FROM (SELECT model_name, source_table, max(source_snapshot_id) AS mark FROM model_runs GROUP BY ALL)
LEFT JOIN {{ ref('source_rows') }} ON table_name = source_table
WHERE source_table IN {{ ref('source_names') }}
GROUP BY model_name, source_table, mark
