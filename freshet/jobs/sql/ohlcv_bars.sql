SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), event_time) AS bar_start,
       first(last_price ORDER BY event_time, tick_id) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, last(last_price ORDER BY event_time, tick_id) AS close_price,
       sum(coalesce(last_qty, 0)) AS volume, count(*) AS tick_count
FROM (SELECT *, unnest([1, 60]) AS width_minutes FROM {{ ref('priced_ticks') }})
GROUP BY ALL
