-- Daily per-instance total bytes per second, without intervals lacking a read rate.
WITH t AS (SELECT * FROM io_throughput WHERE read_bytes_per_sec IS NOT NULL)
SELECT CAST(end_interval_time AS DATE) AS day, dbid, instance_number,
       arg_max(instance_name, end_interval_time) AS instance_name,
       sum(CAST(round(total_bytes_per_sec * 100) AS HUGEINT)) / 100.0 AS total_bytes_per_sec,
       count(*) AS n
FROM t GROUP BY ALL
