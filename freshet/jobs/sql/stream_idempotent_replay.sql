SELECT msg_partition, msg_offset, symbol, event_time, last_price FROM {{ ref('message_ticks') }}
