-- Type-2 price history: distinct segment rows with a current flag and load stamps.
WITH latest AS (SELECT stay_id, max(from_date) AS m FROM assign_attributes GROUP BY stay_id)
SELECT DISTINCT a.stay_id, a.tariff_id, a.service_id, a.from_date, a.to_date, a.tariff_amount,
       CASE WHEN a.price = 0 THEN NULL ELSE a.price END AS price,
       CASE WHEN a.from_date = l.m THEN 1 ELSE 0 END AS is_current,
       TIMESTAMP '2026-03-31 00:00:00' AS loaded_at, TIMESTAMP '2026-03-31 00:00:00' AS updated_at,
       a.inserted_by, a.updated_by
FROM assign_attributes a JOIN latest l USING (stay_id)
