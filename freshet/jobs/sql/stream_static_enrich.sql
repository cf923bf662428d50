SELECT tick_id, ticker.symbol, event_time, last_price, exchange_id, exchange_name, asset_name, sector
FROM ticker
JOIN {{ ref('current_symbols') }} AS pair ON pair.symbol = ticker.symbol
LEFT JOIN {{ ref('current_exchanges') }} AS venue ON venue.id = ticker.exchange_id
