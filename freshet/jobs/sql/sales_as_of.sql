SELECT * EXCLUDE (op)
FROM sales_transactions
WHERE snapshot_id <= (
    SELECT max(snapshot_id) FROM snapshot_log
    WHERE table_name = 'sales_transactions' AND committed_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
