SELECT * EXCLUDE (exchange_id, last_qty, snapshot_id), count(*) OVER (PARTITION BY symbol, event_time) AS copies
FROM ticker
QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY snapshot_id DESC, tick_id DESC) = 1
