WITH cold_latest AS (
    SELECT * FROM {{ ref('keyed_ticks') }}
    WHERE NOT hot_for_movers
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, tick_id DESC) = 1
), cold AS (
    SELECT *, (row_number() OVER (ORDER BY abs(price_change_pct) DESC, symbol))::INTEGER AS rank_no
    FROM cold_latest
    WHERE is_mover
    QUALIFY rank_no <= 50
), fresh AS {{ ref('current_ranking') }}
SELECT symbol, cold.rank_no AS cold_rank, fresh.rank_no AS fresh_rank,
       cold.price_change_pct AS cold_pct, fresh.price_change_pct AS fresh_pct,
       CASE WHEN cold_rank IS NULL THEN 'entered' WHEN fresh_rank IS NULL THEN 'left'
            WHEN fresh_rank < cold_rank THEN 'up' WHEN fresh_rank > cold_rank THEN 'down' ELSE 'same' END AS movement
FROM cold FULL JOIN fresh USING (symbol)
