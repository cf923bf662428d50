SELECT model_name,
       CASE WHEN bool_or(schema_changed) THEN 'invalid' WHEN bool_or(mark IS NULL OR pending > 0) THEN 'stale'
            ELSE 'fresh' END AS freshness,
       count(*) AS input_count, sum(pending)::BIGINT AS pending_snapshots,
       (SELECT max(materialized_at) FROM model_runs AS run WHERE run.model_name = inputs.model_name)
           AS last_materialized_at
FROM {{ ref('input_states') }} AS inputs
GROUP BY model_name
