WITH usable AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY symbol ORDER BY snapshot_id, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM {{ ref('keyed_ticks') }}
    WHERE last_price > 0
), advancing AS (
    SELECT *, last_price / lag(last_price) OVER (PARTITION BY symbol ORDER BY event_time) - 1 AS simple_return
    FROM usable
    WHERE reached IS NULL OR event_time > reached
)
SELECT *
FROM (
    SELECT symbol, count(*) AS tick_count,
           sum(last_price * last_qty) FILTER (last_qty > 0) / sum(last_qty) FILTER (last_qty > 0) AS vwap
    FROM usable
    GROUP BY symbol
) JOIN (
    SELECT symbol, count(simple_return) AS return_count, stddev_samp(simple_return) AS volatility,
           arg_max(last_price, event_time) AS last_price
    FROM advancing
    GROUP BY symbol
) USING (symbol)
