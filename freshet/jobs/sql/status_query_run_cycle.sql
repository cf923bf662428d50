WITH pins AS (
    SELECT moment, table_name, max(snapshot_id) AS pin, arg_max(schema_json, snapshot_id) AS schema_json
    FROM (VALUES ('then'), ('now')) AS moments (moment), snapshot_log
    WHERE moment = 'now' OR committed_at <= TIMESTAMPTZ '2026-02-26 16:10:00+00'
    GROUP BY ALL
), tick AS (
    SELECT * FROM ticker JOIN pins ON table_name = 'ticker' AND snapshot_id <= pin
), pair AS (
    SELECT * FROM symbols_meta JOIN pins ON table_name = 'symbols_meta' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY moment, symbol ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), sale AS (
    SELECT * FROM sales_transactions JOIN pins ON table_name = 'sales_transactions' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY moment, transaction_id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), store AS (
    SELECT * FROM stores JOIN pins ON table_name = 'stores' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY moment, id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), item AS (
    SELECT * FROM item_catalog JOIN pins ON table_name = 'item_catalog' AND snapshot_id <= pin
    QUALIFY row_number() OVER (PARTITION BY moment, id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
), sizes AS (
    SELECT 'top_movers' AS model_name, moment, least(count(*), 50) AS size
    FROM tick WHERE abs(price_change_pct) > 3 AND quote_volume_24h > 1e7 GROUP BY moment
    UNION ALL
    SELECT 'denorm_ticker', moment, count(DISTINCT (symbol, event_time))
    FROM tick JOIN pair USING (moment, symbol) WHERE event_time IS NOT NULL GROUP BY moment
    UNION ALL
    SELECT 'sales_view', sale.moment, count(*)
    FROM sale
    JOIN store ON store.moment = sale.moment AND store.id = sale.store_id
    JOIN item ON item.moment = sale.moment AND item.id = sale.item_id
    GROUP BY sale.moment
), inputs AS (
    SELECT model_name, unnest(tables) AS input_name
    FROM (VALUES ('top_movers', ['ticker']), ('denorm_ticker', ['ticker', 'exchanges', 'symbols_meta']),
                 ('sales_view', ['sales_transactions', 'stores', 'item_catalog'])) AS models (model_name, tables)
), states AS (
    SELECT model_name, CASE WHEN bool_or(old.schema_json <> new.schema_json) THEN 'invalid'
                            WHEN bool_or(old.pin IS DISTINCT FROM new.pin) THEN 'stale' ELSE 'fresh' END AS state
    FROM inputs
    LEFT JOIN pins AS old ON old.table_name = input_name AND old.moment = 'then'
    LEFT JOIN pins AS new ON new.table_name = input_name AND new.moment = 'now'
    GROUP BY ALL
)
SELECT states.model_name, stage, if(stage = 'changed', state, 'fresh') AS freshness,
       coalesce(kept.size, 0) AS stored_rows, coalesce(asked.size, 0) AS query_rows
FROM states
CROSS JOIN (VALUES ('stored', 'then', 'then'), ('changed', 'then', 'now'), ('refreshed', 'now', 'now'))
    AS stages (stage, stored_at, asked_at)
LEFT JOIN sizes AS kept ON kept.model_name = states.model_name AND kept.moment = stored_at
LEFT JOIN sizes AS asked ON asked.model_name = states.model_name AND asked.moment = asked_at
