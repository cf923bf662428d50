SELECT symbol AS msg_key, * EXCLUDE (frame_id, received_at, outcome)
FROM {{ ref('feed_objects') }}
WHERE outcome = 'published'
