WITH ticks AS {{ ref('keyed_ticks') }},
cutoffs AS (
    SELECT snapshot_id,
           (SELECT max(event_time) FROM ticks WHERE ticks.snapshot_id < own.snapshot_id) - INTERVAL 10 MINUTE AS cutoff
    FROM (SELECT DISTINCT snapshot_id FROM ticks) AS own
), flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM ticks JOIN cutoffs USING (snapshot_id)
    WHERE cutoff IS NULL OR event_time > cutoff
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no FROM flagged
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS tick_count,
       sum(coalesce(last_qty, 0)) AS volume
FROM numbered
GROUP BY symbol, session_no
HAVING session_end <= (SELECT max(event_time) FROM ticks) - INTERVAL 15 MINUTE
