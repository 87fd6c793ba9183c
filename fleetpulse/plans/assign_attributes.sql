-- Exact matches per segment, else per-column maxima of unbarred covering periods.
WITH valid AS (
  SELECT * FROM priced_periods WHERE from_date <> to_date AND service_id <> -2 AND tariff_id <> -2
), dates AS (
  SELECT DISTINCT stay_id, from_date AS d FROM valid
  UNION SELECT DISTINCT stay_id, to_date FROM valid
), segs AS (
  SELECT * FROM (SELECT stay_id, d AS seg_from, lead(d) OVER (PARTITION BY stay_id ORDER BY d) AS seg_to
                 FROM dates) WHERE seg_to IS NOT NULL
), exact AS (
  SELECT v.* FROM valid v JOIN segs s
    ON s.stay_id = v.stay_id AND s.seg_from = v.from_date AND s.seg_to = v.to_date
), barred AS (SELECT DISTINCT stay_id, service_id, tariff_id FROM exact),
open_segs AS (
  SELECT s.* FROM segs s
  WHERE NOT EXISTS (SELECT 1 FROM exact e WHERE e.stay_id = s.stay_id AND e.from_date = s.seg_from
                                            AND e.to_date = s.seg_to)
), eligible AS (
  SELECT v.* FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM barred b WHERE b.stay_id = v.stay_id
                      AND b.service_id = v.service_id AND b.tariff_id = v.tariff_id)
)
SELECT stay_id, tariff_id, service_id, from_date, to_date, tariff_amount, price, inserted, updated,
       inserted_by, updated_by FROM exact
UNION ALL
SELECT s.stay_id, max(e.tariff_id), max(e.service_id), s.seg_from, s.seg_to, max(e.tariff_amount),
       max(e.price), max(e.inserted), max(e.updated), max(e.inserted_by), max(e.updated_by)
FROM open_segs s LEFT JOIN eligible e
  ON e.stay_id = s.stay_id AND e.from_date <= s.seg_from AND e.to_date >= s.seg_to
GROUP BY s.stay_id, s.seg_from, s.seg_to
