-- For the instants at which jobs pin their sources, each table's newest snapshot then.
SELECT instant, table_name, max(snapshot_id) AS pin
FROM (
    SELECT run_at AS instant FROM {{ ref('run_times') }}
    UNION ALL
    SELECT unnest(['2026-01-01 00:00:00+00', '2026-02-01 00:00:00+00', '2026-03-01 00:00:00+00'])::TIMESTAMPTZ
) JOIN snapshot_log ON committed_at <= instant
GROUP BY ALL
