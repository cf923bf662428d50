SELECT snapshot_id, symbol, event_time, max(tick_id) AS tick_id,
       arg_max_null(last_price, tick_id) AS last_price, count(*) AS copies
FROM ticker
GROUP BY ALL
