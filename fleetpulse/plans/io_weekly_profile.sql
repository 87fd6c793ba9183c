-- Weekly profile of read plus write bytes: summed per-second rates by weekday and hour of interval start.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots WHERE error_count < 1
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.stat_name, v.value, k.startup_time,
         k.begin_interval_time, k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name IN ('physical read total bytes', 'physical write total bytes')
), d AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time, stat_name
                                     ORDER BY snap_id) AS delta,
         epoch(date_trunc('second', end_interval_time)) - epoch(date_trunc('second', begin_interval_time)) AS s
  FROM vals
)
SELECT dayname(begin_interval_time) AS weekday, CAST(isodow(begin_interval_time) AS INTEGER) AS weekday_no,
       CAST(hour(begin_interval_time) AS INTEGER) AS hour,
       round(sum(CAST(delta AS DECIMAL(38, 6)) / CAST(s AS DECIMAL(38, 0))), 0) * 1.0 AS bytes_per_sec,
       count(*) AS n
FROM d WHERE delta IS NOT NULL AND s > 0
GROUP BY ALL
