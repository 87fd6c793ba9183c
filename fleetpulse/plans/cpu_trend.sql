-- Local straight-line fit of vCPU within six hours either side of each point.
WITH v AS (
  SELECT DISTINCT dbid, instance_number, snap_id, end_interval_time, vcpu,
         (epoch_us(end_interval_time) - epoch_us(TIMESTAMP '2026-01-01 00:00:00')) / 3600000000.0 AS x
  FROM vcpu_usage
), w AS (
  SELECT *, regr_slope(vcpu, x) OVER win AS b, regr_intercept(vcpu, x) OVER win AS a,
         avg(vcpu) OVER win AS m
  FROM v WINDOW win AS (PARTITION BY dbid, instance_number ORDER BY end_interval_time
                        RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR FOLLOWING)
)
SELECT dbid, instance_number, snap_id, end_interval_time, vcpu,
       CASE WHEN b IS NULL THEN m ELSE a + b * x END AS trend
FROM w
