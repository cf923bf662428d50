-- Liquid ticks whose price moved by more than 3% in 24 hours. The declaration ranks them and keeps 50.
WITH movers AS (
    SELECT *, high_24h - low_24h AS price_range
    FROM {{ ref('ticker') }}
    WHERE abs(price_change_pct) > 3 AND quote_volume_24h > 1e7
)
SELECT tick_id, symbol, last_price, price_change_pct, high_24h, low_24h,
       round(price_range, 4) AS range_24h,
       round(try_divide(price_range, low_24h) * 100, 2) AS range_pct,
       round(quote_volume_24h / 1e6, 2) AS volume_usdt_m,
       num_trades_24h, event_time
FROM movers
