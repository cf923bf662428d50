SELECT symbol, time_bucket(INTERVAL 1 MINUTE, event_time) AS bar_start,
       first(last_price ORDER BY event_time, tick_id) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, last(last_price ORDER BY event_time, tick_id) AS close_price,
       sum(coalesce(last_qty, 0)) AS volume, count(*) AS tick_count
FROM {{ ref('watermarked_ticks') }}
WHERE bar_start + INTERVAL 1 MINUTE > watermark
  AND bar_start + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM {{ ref('priced_ticks') }}) - INTERVAL 10 MINUTE
GROUP BY ALL
