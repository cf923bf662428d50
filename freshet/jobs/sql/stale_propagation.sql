WITH RECURSIVE upstream AS (
    SELECT DISTINCT model_name, model_name AS reached, 0 AS links FROM model_refs
    UNION
    SELECT upstream.model_name, input_name, links + 1
    FROM upstream JOIN model_refs ON model_refs.model_name = reached
    WHERE links < (SELECT count(DISTINCT model_name) FROM model_refs)
), behind AS (
    SELECT DISTINCT model_name AS name FROM {{ ref('input_states') }} WHERE mark IS NULL OR pending > 0
)
SELECT model_name, count(DISTINCT name) AS behind_count, min(links) FILTER (name IS NOT NULL) AS nearest_behind,
       count(name) = 0 AS can_skip
FROM upstream LEFT JOIN behind ON name = reached
GROUP BY model_name
