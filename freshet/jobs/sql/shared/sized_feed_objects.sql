WITH frames AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'ARRAY' THEN try(json_extract(payload, '$[*]')) END AS items
    FROM feed_frames
), checked AS (
    SELECT *, if(len(list_filter(items, lambda x: json_type(x) = 'OBJECT')) = len(items), items, [NULL]) AS sound
    FROM frames
), objects AS (
    SELECT frame_id, received_at, unnest(sound) AS item, generate_subscripts(sound, 1) AS position FROM checked
), typed AS (
    SELECT *, item ->> 's' AS symbol,
           try_cast(item ->> 'c' AS DOUBLE) AS last_price,
           try_cast(item ->> 'p' AS DOUBLE) AS price_change,
           try_cast(item ->> 'P' AS DOUBLE) AS price_change_pct,
           try_cast(item ->> 'h' AS DOUBLE) AS high_24h,
           try_cast(item ->> 'l' AS DOUBLE) AS low_24h,
           try_cast(item ->> 'v' AS DOUBLE) AS base_volume_24h,
           try_cast(item ->> 'q' AS DOUBLE) AS quote_volume_24h,
           greatest(try_cast(item ->> 'Q' AS DOUBLE), 0) AS size,
           try_cast(regexp_extract(item ->> 'n', '^[+-]?[0-9]+$') AS BIGINT) AS num_trades_24h,
           try_cast(regexp_extract(item ->> 'E', '^[+-]?[0-9]+$') AS BIGINT) AS event_time_ms
    FROM objects
)
SELECT * EXCLUDE (item),
       CASE WHEN item IS NULL THEN 'bad_frame'
            WHEN symbol IS NULL OR NOT ends_with(symbol, 'USDT') THEN 'other_quote'
            WHEN (item ->> 'q') IS NULL OR quote_volume_24h < 1e6 THEN 'low_volume'
            WHEN last_price + price_change + price_change_pct + high_24h + low_24h + base_volume_24h
                 + quote_volume_24h + num_trades_24h + event_time_ms IS NULL THEN 'invalid'
            ELSE 'published' END AS outcome
FROM typed
