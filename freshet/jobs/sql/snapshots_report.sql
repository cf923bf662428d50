SELECT entry.snapshot_id, entry.table_name, parent_id, committed_at, operation,
       count(*) FILTER (added.snapshot_id = entry.snapshot_id) AS added_records,
       count(*) FILTER (added.snapshot_id = entry.snapshot_id AND op = 'delete') AS delete_records,
       count(added.snapshot_id) AS total_records,
       row_number() OVER (PARTITION BY entry.table_name ORDER BY committed_at DESC, entry.snapshot_id DESC) AS recency
FROM snapshot_log AS entry
LEFT JOIN {{ ref('source_rows') }} AS added
    ON added.table_name = entry.table_name AND added.snapshot_id <= entry.snapshot_id
WHERE entry.table_name IN {{ ref('source_names') }}
GROUP BY entry.snapshot_id, entry.table_name, parent_id, committed_at, operation
