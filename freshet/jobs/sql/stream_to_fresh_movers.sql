SELECT (row_number() OVER (ORDER BY abs(price_change_pct) DESC, symbol))::INTEGER AS rank_no,
       symbol, last_price, price_change_pct, quote_volume_24h, event_time
FROM {{ ref('latest_quotes') }}
WHERE abs(price_change_pct) > 3 AND quote_volume_24h > 1e7
QUALIFY rank_no <= 50
