WITH keys AS (
    SELECT 'ticker' AS table_name, symbol IS NULL OR event_time IS NULL AS has_null, count(*) AS n,
           count(DISTINCT (last_price, price_change, price_change_pct, high_24h, low_24h, base_volume_24h,
                           quote_volume_24h, num_trades_24h, exchange_id, last_qty)) AS variants
    FROM ticker GROUP BY symbol, event_time
    UNION ALL SELECT 'sale_payments', false, count(*), count(DISTINCT t) FROM sale_payments AS t GROUP BY payment_id
    UNION ALL SELECT 'sales_transactions', false, count(*), count(DISTINCT t)
    FROM sales_transactions AS t GROUP BY transaction_id, snapshot_id
    UNION ALL SELECT 'symbols_meta', false, count(*), count(DISTINCT t)
    FROM symbols_meta AS t GROUP BY symbol, snapshot_id
    UNION ALL SELECT 'exchanges', false, count(*), count(DISTINCT t) FROM exchanges AS t GROUP BY id, snapshot_id
    UNION ALL SELECT 'stores', false, count(*), count(DISTINCT t) FROM stores AS t GROUP BY id, snapshot_id
    UNION ALL SELECT 'item_catalog', false, count(*), count(DISTINCT t) FROM item_catalog AS t GROUP BY id, snapshot_id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys
FROM {{ ref('source_names') }} AS names (table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
