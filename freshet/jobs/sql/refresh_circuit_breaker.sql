WITH rates AS (
    SELECT model_name, input_name, count(*) FILTER (snapshot_id <= mark) AS cold, count(snapshot_id) - cold AS hot,
           if(hot = 0, 0, 100 * hot / nullif(cold, 0)) AS pct
    FROM {{ ref('marked_inputs') }} LEFT JOIN {{ ref('source_rows') }} ON table_name = input_name
    GROUP BY model_name, input_name
)
SELECT model_name, count(join_type) AS join_count, if(count(pct) = count(*), max(pct), NULL) AS source_change_pct,
       CASE WHEN source_change_pct IS NULL THEN 'full_first_run' WHEN source_change_pct = 0 THEN 'skip'
            WHEN join_count > 3 THEN 'full_joins' WHEN source_change_pct > 5 THEN 'full_change'
            ELSE 'incremental' END AS decision
FROM model_refs JOIN rates USING (model_name, input_name)
GROUP BY model_name
HAVING bool_and(input_name IN {{ ref('source_names') }})
