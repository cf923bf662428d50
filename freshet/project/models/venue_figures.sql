-- All-time figures per symbol and exchange, in parts that add up. The declaration folds and finishes them.
SELECT symbol, exchange_id,
       count(*) AS tick_count,
       min(last_price) AS min_price,
       max(last_price) AS max_price,
       sum(last_price) AS price_sum,
       min(struct(event_time, tick_id, last_price)) AS opening,
       max(struct(event_time, tick_id, last_price)) AS closing,
       sum(last_qty) FILTER (WHERE last_qty > 0) AS volume,
       sum(last_price * last_qty) FILTER (WHERE last_qty > 0) AS turnover
FROM {{ ref('ticker') }}
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND last_price IS NOT NULL
GROUP BY symbol, exchange_id
