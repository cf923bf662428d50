WITH runs AS (
    SELECT model_name, max(source_change_pct) AS x, max(duration_ms) AS y, bool_or(refresh_mode = 'full') AS is_full
    FROM model_runs
    GROUP BY model_name, run_id
), lines AS (
    SELECT model_name, count(*) AS training_runs, regr_intercept(y, x) AS intercept_ms, regr_slope(y, x) AS ms_per_pct
    FROM runs
    WHERE NOT is_full AND x IS NOT NULL AND y IS NOT NULL
    GROUP BY model_name
    HAVING count(*) >= 5 AND count(DISTINCT x) >= 2
)
SELECT *, if(ms_per_pct > 0, (full_ms - intercept_ms) / ms_per_pct, NULL) AS break_even_pct
FROM lines LEFT JOIN (SELECT model_name, avg(y) AS full_ms FROM runs WHERE is_full GROUP BY ALL) USING (model_name)
