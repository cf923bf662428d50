SELECT * EXCLUDE (sent_at), timezone('UTC', event_time)::DATE AS event_date FROM {{ ref('message_ticks') }}
