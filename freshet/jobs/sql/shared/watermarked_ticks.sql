-- The priced ticks in three batches, each with the watermark that the batches before it have set.
WITH batched AS (
    SELECT *, (snapshot_id > low + (high - low) // 3)::INTEGER + (snapshot_id > low + (high - low) * 2 // 3)::INTEGER
                  AS batch
    FROM {{ ref('priced_ticks') }}, (SELECT min(snapshot_id) AS low, max(snapshot_id) AS high FROM ticker)
)
SELECT *, greatest((SELECT max(event_time) FROM batched WHERE batch < own.batch) - INTERVAL 10 MINUTE,
                   make_timestamptz(0)) AS watermark
FROM batched AS own
