-- Combined hourly load per site of its chosen instances, summarised by weekday and hour.
WITH barred AS (
  SELECT 'awr' AS name UNION SELECT lower(instance_name) FROM db_instances WHERE version LIKE '12.%'
), chosen AS (
  SELECT DISTINCT CASE WHEN contains(host_name, '.') THEN substr(host_name, instr(host_name, '.') + 1) ELSE host_name END AS site,
         lower(instance_name) AS name
  FROM db_instances WHERE lower(instance_name) NOT IN (SELECT name FROM barred)
), loads AS (
  SELECT instance_name, end_interval_time AS moment, 'vcpu' AS metric, vcpu AS v FROM vcpu_usage
  UNION ALL SELECT instance_name, end_interval_time, 'io_bytes_per_sec', total_bytes_per_sec FROM io_throughput
  UNION ALL SELECT instance_name, end_interval_time, 'redo_bytes_per_sec', redo_bytes_per_sec FROM redo_rate
), hourly AS (
  SELECT site, metric, date_trunc('hour', moment) AS h, sum(v) AS total
  FROM loads JOIN chosen ON lower(instance_name) = name WHERE v IS NOT NULL GROUP BY ALL
)
SELECT site, metric, CAST(isodow(h) AS INT) AS weekday_no, CAST(hour(h) AS INT) AS hour, count(*) AS hours,
       avg(total) AS mean_load, max(total) AS peak_load
FROM hourly GROUP BY ALL
