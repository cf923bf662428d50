SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, 'symbol') IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
            WHEN coalesce(json_type(body, 'event_time_ms'), '') NOT LIKE '%BIGINT' THEN 'no_event_time'
            WHEN json_type(body, 'num_trades_24h') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR list_has_any(
                json_type(body, ['last_price', 'price_change', 'price_change_pct', 'high_24h', 'low_24h',
                                 'base_volume_24h', 'quote_volume_24h']),
                ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
            ) THEN 'bad_measure' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM {{ ref('message_documents') }}
WHERE reason IS NOT NULL
