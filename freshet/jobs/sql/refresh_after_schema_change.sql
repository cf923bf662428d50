SELECT symbol, count(*) AS tick_count, count(last_qty) AS sized_ticks, sum(coalesce(last_qty, 0)) AS volume, (
    SELECT if(arg_min(schema_json, snapshot_id) = arg_max(schema_json, snapshot_id), 'incremental', 'full')
    FROM snapshot_log
    WHERE table_name = 'ticker'
) AS refresh_mode
FROM ticker
WHERE symbol IS NOT NULL
GROUP BY symbol
