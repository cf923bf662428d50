SELECT sector, event_date, count(DISTINCT symbol) AS symbol_count,
       count(DISTINCT (symbol, time_bucket(INTERVAL 1 HOUR, event_time))) AS active_hours, count(*) AS tick_count,
       sum(coalesce(last_price * last_qty, 0)) AS turnover
FROM {{ ref('unique_ticks') }} JOIN {{ ref('current_symbols') }} USING (symbol)
GROUP BY ALL
