SELECT * EXCLUDE (position, size) FROM {{ ref('sized_feed_objects') }}
