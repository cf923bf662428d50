WITH sources AS (
    SELECT run_at AS instant, unnest(['sales_transactions', 'stores', 'item_catalog']) AS table_name
    FROM {{ ref('run_times') }}
), moves AS (
    SELECT instant, row_number() OVER in_order = 1 OR pin IS DISTINCT FROM lag(pin) OVER in_order AS moved
    FROM sources LEFT JOIN {{ ref('pins') }} USING (instant, table_name)
    WINDOW in_order AS (PARTITION BY table_name ORDER BY instant)
)
SELECT instant AS run_at, (count(*) FILTER (moved))::INTEGER AS changed_sources,
       if(bool_or(moved), 'refreshed', 'skipped') AS outcome, coalesce(any_value(sales), 0) AS result_rows
FROM moves
LEFT JOIN (SELECT instant, count(*) AS sales FROM {{ ref('pinned_sales_model') }} GROUP BY ALL) USING (instant)
GROUP BY instant
