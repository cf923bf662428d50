SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end,
       epoch_ms(date_trunc('millisecond', gap_end)) - epoch_ms(date_trunc('millisecond', gap_start)) AS gap_ms
FROM ticker
WHERE event_time IS NOT NULL
QUALIFY gap_end > gap_start + INTERVAL 5 MINUTE
