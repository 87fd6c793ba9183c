-- Days of each stay that no accommodation line bills or that several do, day by day.
WITH days AS (
  SELECT source_stay_id, CAST(unnest(generate_series(from_date, least(coalesce(to_date, DATE '2026-03-31'),
         DATE '2026-03-31') - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM stays WHERE from_date IS NOT NULL AND stay_type IS DISTINCT FROM 0
), lines AS (
  SELECT source_stay_id, coalesce(from_date, DATE '2000-01-01') AS f, coalesce(to_date, DATE '2999-12-31') AS t
  FROM (SELECT DISTINCT * FROM stay_services WHERE kind = 'HOTE')
), billed AS (
  SELECT d.source_stay_id, day, count(f) AS n
  FROM days d LEFT JOIN lines l ON l.source_stay_id = d.source_stay_id AND f <= day AND day < t GROUP BY ALL
), found AS (
  SELECT source_stay_id, day, CASE WHEN n = 0 THEN 'unbilled' ELSE 'multiple' END AS finding FROM billed WHERE n <> 1
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY source_stay_id, finding ORDER BY day) AS INT) AS run FROM found
)
SELECT source_stay_id, finding, min(day) AS period_from, max(day) + 1 AS period_to, CAST(count(*) AS INT) AS days
FROM runs GROUP BY source_stay_id, finding, run
