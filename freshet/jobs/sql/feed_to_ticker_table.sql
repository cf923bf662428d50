SELECT timezone('UTC', event_time)::DATE AS event_date, symbol, count(*) AS tick_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       (sum(count(*)) OVER ())::BIGINT AS table_rows
FROM (
    SELECT symbol, make_timestamptz(event_time_ms * 1000) AS event_time
    FROM {{ ref('feed_objects') }}
    WHERE outcome = 'published'
)
GROUP BY event_date, symbol
