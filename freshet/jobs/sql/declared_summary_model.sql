SELECT symbol, exchange_id, count(*) AS tick_count, min(last_price) AS min_price, max(last_price) AS max_price,
       avg(last_price) AS avg_price, first(last_price ORDER BY event_time, tick_id) AS open_price,
       last(last_price ORDER BY event_time, tick_id) AS close_price,
       coalesce(sum(last_qty) FILTER (last_qty > 0), 0) AS volume,
       sum(last_price * last_qty) FILTER (last_qty > 0) / sum(last_qty) FILTER (last_qty > 0) AS vwap
FROM {{ ref('priced_ticks') }}
GROUP BY ALL
