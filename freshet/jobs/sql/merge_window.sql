SELECT tick_id, symbol, event_date, last_price, row_number() OVER in_order AS seq_no,
       lag(last_price) OVER in_order AS previous_price, max(last_price) OVER in_order AS running_high,
       if(bool_or(hot_for_movers) OVER (PARTITION BY symbol, event_date), 'hot', 'cold') AS layer
FROM {{ ref('priced_ticks') }}
WINDOW in_order AS (PARTITION BY symbol, event_date ORDER BY event_time, tick_id)
