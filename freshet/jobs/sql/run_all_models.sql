WITH inputs (model_name, table_name) AS (
    VALUES ('top_movers', 'ticker'),
           ('sales_view', 'sales_transactions'), ('sales_view', 'stores'), ('sales_view', 'item_catalog'),
           ('denorm_ticker', 'ticker'), ('denorm_ticker', 'exchanges'), ('denorm_ticker', 'symbols_meta')
), marks AS (
    SELECT model_name, source_table AS table_name, max(source_snapshot_id) AS mark FROM model_runs GROUP BY ALL
), rates AS (
    SELECT model_name, count(*) FILTER (snapshot_id <= mark) AS cold, count(snapshot_id) - cold AS hot,
           if(hot = 0, 0, 100 * hot / nullif(cold, 0)) AS pct
    FROM inputs LEFT JOIN marks USING (model_name, table_name) LEFT JOIN {{ ref('source_rows') }} USING (table_name)
    GROUP BY model_name, table_name
), models AS (
    SELECT model_name, if(count(pct) = count(*), max(pct), NULL) AS change_pct,
           CASE model_name WHEN 'top_movers' THEN (SELECT count(*) FROM {{ ref('all_time_ranking') }})
                           WHEN 'sales_view' THEN (SELECT count(*) FROM {{ ref('sales_model') }})
                           ELSE (SELECT count(*) FROM {{ ref('enriched_ticks') }}) END AS result_rows
    FROM rates
    GROUP BY model_name
)
SELECT 1 AS pass_no, model_name,
       CASE WHEN change_pct = 0 THEN 'skipped' WHEN change_pct <= 5 THEN 'incremental' ELSE 'full' END AS refresh_mode,
       change_pct AS source_change_pct, result_rows
FROM models
UNION ALL SELECT 2, model_name, 'skipped', 0, result_rows FROM models
