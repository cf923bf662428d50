WITH judged AS (
    SELECT *, event_time IS NOT NULL AND event_time > ALL (
        SELECT committed_at FROM snapshot_log WHERE snapshot_id = (
            SELECT max(source_snapshot_id) FROM model_runs WHERE model_name = 'top_movers' AND source_table = 'ticker'
        )
    ) AS by_time
    FROM {{ ref('ticks') }}
)
SELECT tick_id, symbol, event_time, snapshot_id,
       CASE WHEN hot_for_movers AND by_time THEN 'both' WHEN by_time THEN 'reread' ELSE 'missed' END AS verdict
FROM judged
WHERE hot_for_movers OR by_time
