-- Casting the JSON text of a field leaves quoted numbers, which keep their quotes, as null.
SELECT msg_partition, msg_offset, sent_at,
       CASE WHEN json_type(body, 'symbol') = 'VARCHAR' THEN body ->> 'symbol' END AS symbol,
       try_cast((body -> 'last_price')::VARCHAR AS DOUBLE) AS last_price,
       try_cast((body -> 'price_change')::VARCHAR AS DOUBLE) AS price_change,
       try_cast((body -> 'price_change_pct')::VARCHAR AS DOUBLE) AS price_change_pct,
       try_cast((body -> 'high_24h')::VARCHAR AS DOUBLE) AS high_24h,
       try_cast((body -> 'low_24h')::VARCHAR AS DOUBLE) AS low_24h,
       try_cast((body -> 'base_volume_24h')::VARCHAR AS DOUBLE) AS base_volume_24h,
       try_cast((body -> 'quote_volume_24h')::VARCHAR AS DOUBLE) AS quote_volume_24h,
       CASE WHEN json_type(body, 'num_trades_24h') LIKE '%BIGINT' THEN (body ->> 'num_trades_24h')::BIGINT END
           AS num_trades_24h,
       CASE WHEN json_type(body, 'event_time_ms') LIKE '%BIGINT'
            THEN make_timestamptz((body ->> 'event_time_ms')::BIGINT * 1000) END AS event_time
FROM {{ ref('message_documents') }}
