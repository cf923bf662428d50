WITH cutoffs AS (
    SELECT snapshot_id,
           (SELECT max(event_time) FROM ticker WHERE ticker.snapshot_id < own.snapshot_id)
               - INTERVAL 10 MINUTE AS cutoff
    FROM (SELECT DISTINCT snapshot_id FROM ticker) AS own
)
SELECT tick_id, symbol, event_time, snapshot_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, cutoff
FROM ticker JOIN cutoffs USING (snapshot_id)
WHERE window_start + INTERVAL 1 MINUTE <= cutoff
