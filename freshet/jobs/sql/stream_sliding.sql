SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start, count(*) AS tick_count,
       avg(last_price) AS avg_price, sum(coalesce(last_qty, 0)) AS volume
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {{ ref('watermarked_ticks') }})
WHERE window_start + INTERVAL 15 MINUTE > watermark
  AND window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM {{ ref('priced_ticks') }}) - INTERVAL 10 MINUTE
GROUP BY ALL
