SELECT * EXCLUDE (received_at) FROM {{ ref('feed_objects') }}
