WITH ticks AS (
    SELECT symbol, make_timestamptz(event_time_ms * 1000) AS event_time, last_price, size
    FROM {{ ref('sized_feed_objects') }}
    WHERE outcome = 'published'
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time_ms ORDER BY frame_id, position) = 1
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
       arg_min(last_price, event_time) AS open_price, max(last_price) AS high_price, min(last_price) AS low_price,
       arg_max(last_price, event_time) AS close_price, count(*) AS tick_count,
       count(DISTINCT time_bucket(INTERVAL 1 MINUTE, event_time)) AS active_minutes,
       sum(size) AS volume, sum(last_price * size) / nullif(sum(size), 0) AS vwap
FROM ticks
GROUP BY ALL
