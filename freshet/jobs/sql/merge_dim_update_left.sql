SELECT tick_id, symbol, event_time, last_price, exchange_id, exchange_name,
       if(exchange_id IN (SELECT id FROM {{ ref('exchanges_log') }} WHERE is_hot), 'hot', 'cold') AS layer
FROM {{ ref('ticks') }} AS tick
LEFT JOIN {{ ref('current_exchanges') }} AS venue ON venue.id = tick.exchange_id
WHERE NOT tick.hot_for_denorm
