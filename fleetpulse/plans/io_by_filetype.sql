-- Small and large read and write throughput and request rates per file type, last day.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 1 DAY
), per_fn AS (
  SELECT k.dbid, k.instance_number, k.snap_id, k.startup_time, k.begin_interval_time,
         k.end_interval_time, x.filetype_name,
         CASE WHEN count(*) = count(small_read_megabytes) THEN sum(small_read_megabytes) END AS srm,
         CASE WHEN count(*) = count(small_write_megabytes) THEN sum(small_write_megabytes) END AS swm,
         CASE WHEN count(*) = count(large_read_megabytes) THEN sum(large_read_megabytes) END AS lrm,
         CASE WHEN count(*) = count(large_write_megabytes) THEN sum(large_write_megabytes) END AS lwm,
         CASE WHEN count(*) = count(small_read_reqs) THEN sum(small_read_reqs) END AS srr,
         CASE WHEN count(*) = count(small_write_reqs) THEN sum(small_write_reqs) END AS swr,
         CASE WHEN count(*) = count(large_read_reqs) THEN sum(large_read_reqs) END AS lrr,
         CASE WHEN count(*) = count(large_write_reqs) THEN sum(large_write_reqs) END AS lwr
  FROM iostat_detail x JOIN kept k USING (dbid, instance_number, snap_id)
  GROUP BY ALL
), d AS (
  SELECT dbid, instance_number, snap_id, startup_time, end_interval_time, filetype_name,
         CAST(epoch_us(end_interval_time) - epoch_us(begin_interval_time) AS HUGEINT) AS t,
         CAST(srm - lag(srm) OVER w AS HUGEINT) AS a1, CAST(swm - lag(swm) OVER w AS HUGEINT) AS a2,
         CAST(lrm - lag(lrm) OVER w AS HUGEINT) AS a3, CAST(lwm - lag(lwm) OVER w AS HUGEINT) AS a4,
         CAST(srr - lag(srr) OVER w AS HUGEINT) AS r1, CAST(swr - lag(swr) OVER w AS HUGEINT) AS r2,
         CAST(lrr - lag(lrr) OVER w AS HUGEINT) AS r3, CAST(lwr - lag(lwr) OVER w AS HUGEINT) AS r4
  FROM per_fn
  WINDOW w AS (PARTITION BY dbid, instance_number, startup_time, filetype_name ORDER BY snap_id)
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT d.dbid, d.instance_number, i.host_name, i.instance_name, d.snap_id, d.end_interval_time,
       d.filetype_name,
       sign(a1) * ((2 * abs(a1) * 1048576 * 1000000 + t) // (2 * t)) * 1.0 AS small_read_bytes_per_sec,
       sign(a2) * ((2 * abs(a2) * 1048576 * 1000000 + t) // (2 * t)) * 1.0 AS small_write_bytes_per_sec,
       sign(a3) * ((2 * abs(a3) * 1048576 * 1000000 + t) // (2 * t)) * 1.0 AS large_read_bytes_per_sec,
       sign(a4) * ((2 * abs(a4) * 1048576 * 1000000 + t) // (2 * t)) * 1.0 AS large_write_bytes_per_sec,
       sign(r1) * ((2 * abs(r1) * 100000000 + t) // (2 * t)) / 100.0 AS small_read_reqs_per_sec,
       sign(r2) * ((2 * abs(r2) * 100000000 + t) // (2 * t)) / 100.0 AS small_write_reqs_per_sec,
       sign(r3) * ((2 * abs(r3) * 100000000 + t) // (2 * t)) / 100.0 AS large_read_reqs_per_sec,
       sign(r4) * ((2 * abs(r4) * 100000000 + t) // (2 * t)) / 100.0 AS large_write_reqs_per_sec
FROM d JOIN inst i USING (dbid, instance_number, startup_time)
WHERE a1 IS NOT NULL AND a2 IS NOT NULL AND a3 IS NOT NULL AND a4 IS NOT NULL
  AND r1 IS NOT NULL AND r2 IS NOT NULL AND r3 IS NOT NULL AND r4 IS NOT NULL
