SELECT stage, symbol, count(*) AS tick_count, max(event_time) AS last_event_time
FROM (SELECT *, unnest(['interrupted', 'recovered']) AS stage FROM {{ ref('ticks') }})
WHERE symbol IS NOT NULL AND (stage = 'recovered' OR NOT hot_for_bars)
GROUP BY ALL
