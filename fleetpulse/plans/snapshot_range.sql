-- Lowest and highest snapshot ids inside a wall-clock window, per instance.
SELECT dbid, instance_number, min(snap_id) AS begin_snap, max(snap_id) AS end_snap
FROM snapshots
WHERE date_trunc('hour', begin_interval_time) >= date_trunc('hour', TIMESTAMP '2026-03-30 08:00:00' - INTERVAL 1 HOUR)
  AND date_trunc('hour', end_interval_time) <= date_trunc('hour', TIMESTAMP '2026-03-30 18:00:00')
GROUP BY ALL
