WITH cold_ticks AS (
    SELECT * FROM {{ ref('keyed_ticks') }}
    WHERE NOT hot_for_denorm
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY snapshot_id DESC, tick_id DESC) = 1
), cold_enriched AS (
    SELECT tick.symbol, last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
           quote_volume_24h, num_trades_24h, event_time, exchange_id, exchange_name, asset_name, sector
    FROM cold_ticks AS tick
    JOIN {{ ref('cold_symbols') }} AS pair ON pair.symbol = tick.symbol
    LEFT JOIN {{ ref('cold_exchanges') }} AS venue ON venue.id = tick.exchange_id
), compared AS (
    SELECT 'sales_view' AS model_name, old.transaction_id IS NOT NULL AS in_old,
           new.transaction_id IS NOT NULL AS in_new, old IS DISTINCT FROM new AS differs
    FROM {{ ref('cold_sales_model') }} AS old
    FULL JOIN (SELECT * EXCLUDE (layer) FROM {{ ref('sales_model') }}) AS new ON old.transaction_id = new.transaction_id
    UNION ALL
    SELECT 'denorm_ticker', old.symbol IS NOT NULL, new.symbol IS NOT NULL, old IS DISTINCT FROM new
    FROM cold_enriched AS old
    FULL JOIN (SELECT * EXCLUDE (layer) FROM {{ ref('enriched_ticks') }}) AS new
        ON old.symbol = new.symbol AND old.event_time = new.event_time
)
SELECT model_name, count(*) FILTER (in_old) AS rows_before, count(*) FILTER (NOT in_old) AS rows_added,
       count(*) FILTER (in_old AND in_new AND differs) AS rows_updated, count(*) FILTER (NOT in_new) AS rows_excluded,
       count(*) FILTER (in_new) AS rows_after
FROM (SELECT unnest(['sales_view', 'denorm_ticker']) AS model_name) LEFT JOIN compared USING (model_name)
GROUP BY model_name
