SELECT symbol, count(*) AS tick_count, count(last_qty) AS sized_ticks, sum(coalesce(last_qty, 0)) AS volume,
       max(event_time) AS last_event_time,
       if(max(snapshot_id) > (SELECT min(snapshot_id) + (max(snapshot_id) - min(snapshot_id)) * 2 // 3 FROM ticker),
          'hot', 'cold') AS layer
FROM ticker
WHERE symbol IS NOT NULL
GROUP BY symbol
