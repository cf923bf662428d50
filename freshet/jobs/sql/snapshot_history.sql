WITH RECURSIVE timeline AS (
    SELECT snapshot_id, table_name, parent_id, committed_at AS made_current_at,
           lead(committed_at) OVER in_order AS superseded_at,
           coalesce(schema_json <> lag(schema_json) OVER in_order, false) AS schema_changed
    FROM snapshot_log
    WINDOW in_order AS (PARTITION BY table_name ORDER BY committed_at, snapshot_id)
), ancestors AS (
    SELECT table_name, snapshot_id, parent_id, [snapshot_id] AS visited FROM timeline WHERE superseded_at IS NULL
    UNION ALL
    SELECT parent.table_name, parent.snapshot_id, parent.parent_id, list_append(visited, parent.snapshot_id)
    FROM ancestors AS child
    JOIN snapshot_log AS parent ON parent.table_name = child.table_name AND parent.snapshot_id = child.parent_id
    WHERE NOT list_contains(visited, parent.snapshot_id)
)
SELECT timeline.*, len(visited) - 1 AS steps_from_head, visited IS NOT NULL AS is_current_ancestor
FROM timeline LEFT JOIN ancestors USING (snapshot_id)
