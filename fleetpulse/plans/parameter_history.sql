-- Runs of equal parameter values per database, instance and setting.
WITH vals AS (
  SELECT DISTINCT CAST(dbid AS VARCHAR) AS origin, instance_number, stat_name AS parameter, snap_id, value
  FROM stat_values WHERE stat_class = 'parameter' AND value IS NOT NULL
), marked AS (
  SELECT *, lag(value) OVER w IS DISTINCT FROM value AS changed FROM vals
  WINDOW w AS (PARTITION BY origin, instance_number, parameter ORDER BY snap_id)
), numbered AS (
  SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY origin, instance_number, parameter ORDER BY snap_id) AS run
  FROM marked
), runs AS (
  SELECT origin, instance_number, parameter, run, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id,
         min(value) AS value
  FROM numbered GROUP BY ALL
), ends AS (
  SELECT DISTINCT CAST(dbid AS VARCHAR) AS origin, instance_number, snap_id, end_interval_time FROM snapshots
)
SELECT r.origin, r.instance_number, parameter, first_snap_id, last_snap_id, e.end_interval_time AS valid_from, value,
       lag(value) OVER w AS previous_value, CAST(lead(run) OVER w IS NULL AS INT) AS is_current
FROM runs r LEFT JOIN ends e ON e.origin = r.origin AND e.instance_number = r.instance_number AND e.snap_id = first_snap_id
WINDOW w AS (PARTITION BY r.origin, r.instance_number, parameter ORDER BY run)
