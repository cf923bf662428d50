WITH messages AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS lost_before,
           count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM ticker_messages
)
SELECT msg_partition, count(*) AS message_count, count(*) / (SELECT count(*) FROM ticker_messages) AS share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(lost_before), 0)::BIGINT AS lost_offsets, count(*) FILTER (lost_before > 0) AS gap_count,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS top_key_messages,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM messages
GROUP BY msg_partition
