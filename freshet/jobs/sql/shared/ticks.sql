-- Each tick with its UTC day, whether it is a mover, and whether it is hot for each of three models.
SELECT *,
       timezone('UTC', event_time)::DATE AS event_date,
       coalesce(abs(price_change_pct) > 3 AND quote_volume_24h > 1e7, false) AS is_mover,
       snapshot_id > ALL (
           SELECT source_snapshot_id FROM model_runs WHERE model_name = 'top_movers' AND source_table = 'ticker'
       ) AS hot_for_movers,
       snapshot_id > ALL (
           SELECT source_snapshot_id FROM model_runs WHERE model_name = 'denorm_ticker' AND source_table = 'ticker'
       ) AS hot_for_denorm,
       snapshot_id > ALL (
           SELECT source_snapshot_id FROM model_runs WHERE model_name = 'ticker_bars' AND source_table = 'ticker'
       ) AS hot_for_bars
FROM ticker
