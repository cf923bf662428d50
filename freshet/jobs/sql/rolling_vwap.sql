SELECT tick_id, symbol, event_time, count(*) OVER recent AS window_ticks, sum(last_qty) OVER recent AS window_qty,
       sum(last_price * last_qty) OVER recent / window_qty AS vwap
FROM {{ ref('keyed_ticks') }}
WHERE last_price > 0 AND last_qty > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE 300000000 PRECEDING)
