WITH latest AS (
    SELECT * FROM {{ ref('keyed_ticks') }} JOIN {{ ref('pins') }} ON table_name = 'ticker' AND snapshot_id <= pin
    WHERE instant >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY instant, symbol ORDER BY event_time DESC, tick_id DESC) = 1
)
SELECT instant AS run_at,
       (row_number() OVER (PARTITION BY instant ORDER BY abs(price_change_pct) DESC, symbol))::INTEGER AS rank_no,
       symbol, last_price, price_change_pct, event_time
FROM latest
WHERE is_mover
QUALIFY rank_no <= 50
