WITH returns AS (
    SELECT tick_id, symbol, event_time,
           last_price / lag(last_price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) - 1 AS simple_return
    FROM {{ ref('keyed_ticks') }}
    WHERE last_price > 0
)
SELECT *, count(simple_return) OVER so_far AS return_count, stddev_samp(simple_return) OVER so_far AS volatility
FROM returns
WINDOW so_far AS (PARTITION BY symbol ORDER BY event_time, tick_id)
