-- Going through text gives the shortest decimal form of a double, which Spark's rounding starts from.
SELECT tick_id, symbol, last_price, price_change_pct, high_24h, low_24h,
       round((high_24h - low_24h)::VARCHAR::DECIMAL(38, 21), 4)::DOUBLE AS range_24h,
       round(((high_24h - low_24h) / nullif(low_24h, 0) * 100)::VARCHAR::DECIMAL(38, 21), 2)::DOUBLE AS range_pct,
       round((quote_volume_24h / 1e6)::VARCHAR::DECIMAL(38, 21), 2)::DOUBLE AS volume_usdt_m,
       num_trades_24h, event_time, if(hot_for_movers, 'hot', 'cold') AS layer
FROM {{ ref('ticks') }}
WHERE is_mover
