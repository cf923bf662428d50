SELECT (row_number() OVER (ORDER BY abs(price_change_pct) DESC, symbol))::INTEGER AS rank_no, * EXCLUDE (tick_id)
FROM {{ ref('movers') }}
WHERE tick_id IN (SELECT tick_id FROM {{ ref('latest_ticks') }})
QUALIFY rank_no <= 50
