SELECT msg_partition, timezone('UTC', event_time)::DATE AS event_date, count(*) AS row_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{ ref('message_ticks') }}
GROUP BY ALL
