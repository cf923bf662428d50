SELECT tick.symbol, event_time, last_price, exchange_id, exchange_name, sector, EXISTS (
    SELECT 1 FROM {{ ref('ticks') }} AS cold
    WHERE NOT cold.hot_for_denorm AND cold.symbol = tick.symbol AND cold.event_time = tick.event_time
) AS overrides_cold
FROM {{ ref('unique_ticks') }} AS tick
JOIN {{ ref('current_symbols') }} AS pair ON pair.symbol = tick.symbol
LEFT JOIN {{ ref('current_exchanges') }} AS venue ON venue.id = tick.exchange_id
WHERE tick.hot_for_denorm
