WITH changes AS (
    SELECT 'stores' AS table_name, id, snapshot_id, is_hot,
           if(op = 'delete', NULL, json_array(manager, city, state, zip, region)::VARCHAR) AS content
    FROM {{ ref('stores_log') }}
    UNION ALL
    SELECT 'item_catalog', id, snapshot_id, is_hot, if(op = 'delete', NULL, json_array(cost, vendor, category)::VARCHAR)
    FROM {{ ref('items_log') }}
), versions AS (
    SELECT table_name, id, arg_max_null(content, snapshot_id) FILTER (NOT is_hot) AS old,
           arg_max_null(content, snapshot_id) AS new, count(*) FILTER (is_hot) AS hot_versions,
           max(snapshot_id) AS last_snapshot_id
    FROM changes
    GROUP BY ALL
)
SELECT table_name, id,
       CASE WHEN old IS NULL AND new IS NULL THEN 'transient' WHEN old IS NULL THEN 'insert'
            WHEN new IS NULL THEN 'delete' WHEN old = new THEN 'unchanged' ELSE 'update' END AS change_kind,
       hot_versions, last_snapshot_id
FROM versions
WHERE hot_versions > 0
