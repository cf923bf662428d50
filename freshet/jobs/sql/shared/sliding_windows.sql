SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start, count(*) AS tick_count,
       avg(last_price) AS avg_price, min(last_price) AS min_price, max(last_price) AS max_price,
       sum(coalesce(last_qty, 0)) AS volume
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {{ ref('priced_ticks') }})
GROUP BY ALL
