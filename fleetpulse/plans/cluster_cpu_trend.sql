-- Local straight-line fit of cluster vCPU within six hours either side, per database.
WITH c AS (
  SELECT DISTINCT dbid, snap_id, end_interval_time, vcpu,
         (epoch_us(end_interval_time) - epoch_us(TIMESTAMP '2026-01-01 00:00:00')) / 3600000000.0 AS x
  FROM cluster_cpu_series
), w AS (
  SELECT *, regr_slope(vcpu, x) OVER win AS b, regr_intercept(vcpu, x) OVER win AS a,
         avg(vcpu) OVER win AS m
  FROM c WINDOW win AS (PARTITION BY dbid ORDER BY end_interval_time
                        RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR FOLLOWING)
)
SELECT dbid, snap_id, end_interval_time, vcpu, CASE WHEN b IS NULL THEN m ELSE a + b * x END AS trend
FROM w
