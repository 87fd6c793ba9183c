-- Segments between consecutive distinct boundary dates of valid priced periods, per stay.
WITH valid AS (
  SELECT * FROM priced_periods WHERE from_date <> to_date AND service_id <> -2 AND tariff_id <> -2
), dates AS (
  SELECT DISTINCT stay_id, from_date AS d FROM valid
  UNION SELECT DISTINCT stay_id, to_date FROM valid
), seq AS (
  SELECT stay_id, d, lead(d) OVER (PARTITION BY stay_id ORDER BY d) AS nxt FROM dates
)
SELECT stay_id, d AS seg_from, nxt AS seg_to FROM seq WHERE nxt IS NOT NULL
