WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM {{ ref('keyed_ticks') }}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS session_no FROM flagged
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS tick_count,
       sum(coalesce(last_qty, 0)) AS volume, min(last_price) AS min_price, max(last_price) AS max_price
FROM numbered
GROUP BY symbol, session_no
