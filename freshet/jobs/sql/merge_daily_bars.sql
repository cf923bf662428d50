SELECT symbol, event_date, first(last_price ORDER BY event_time, tick_id) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, last(last_price ORDER BY event_time, tick_id) AS close_price,
       sum(coalesce(last_qty, 0)) AS volume, count(*) AS tick_count, if(bool_or(hot_for_bars), 'hot', 'cold') AS layer
FROM {{ ref('priced_ticks') }}
GROUP BY symbol, event_date
