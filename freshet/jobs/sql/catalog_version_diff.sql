WITH old AS (
    SELECT id, cost, vendor, category
    FROM item_catalog
    WHERE snapshot_id <= (
        SELECT max(snapshot_id) FROM snapshot_log
        WHERE table_name = 'item_catalog' AND committed_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), new AS (
    SELECT id, cost, vendor, category FROM {{ ref('current_items') }}
)
SELECT id, 'delete' AS change_type, cost, vendor, category FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT id, 'insert', cost, vendor, category FROM (FROM new EXCEPT FROM old)
