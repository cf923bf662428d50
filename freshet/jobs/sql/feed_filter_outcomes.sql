SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS received_hour, outcome,
       count(*) AS item_count, count(DISTINCT frame_id) AS frame_count
FROM {{ ref('feed_objects') }}
GROUP BY ALL
