SELECT (row_number() OVER (ORDER BY abs(price_change_pct) DESC, symbol, event_time, tick_id))::INTEGER AS rank_no, *
FROM {{ ref('movers') }}
QUALIFY rank_no <= 50
