-- Accommodation lines priced over their period clipped to the stay.
WITH p AS (
  SELECT l.*, s.stay_id AS s_stay_id, s.source AS s_source, s.from_date AS s_from, s.to_date AS s_to
  FROM stay_services l LEFT JOIN stays s ON s.source_stay_id = l.source_stay_id
  WHERE l.kind = 'HOTE' AND (s.stay_type IS NULL OR s.stay_type <> 0)
), pm AS (
  SELECT p.*, m.site_id AS m_site, m.service_code AS m_code, m.tariff_code AS m_tariff,
         m.from_date AS m_from, m.to_date AS m_to, m.tariff_amount AS m_amount,
         m.entered_price AS m_price
  FROM p LEFT JOIN stay_overrides m
    ON m.source_stay_id = p.source_stay_id
   AND coalesce(m.from_date, DATE '2000-01-01') =
       CASE WHEN p.s_from IS NULL THEN NULL ELSE greatest(coalesce(p.from_date, DATE '2000-01-01'), p.s_from) END
   AND coalesce(m.to_date, DATE '2999-12-31') =
       least(coalesce(p.to_date, DATE '2999-12-31'), coalesce(p.s_to, DATE '2999-12-31'))
)
SELECT DISTINCT
  coalesce(CASE WHEN pm.s_source = 'HM' THEN pm.s_stay_id END, -2) AS stay_id,
  coalesce(t.tariff_id, pm.tariff_id, -2) AS tariff_id,
  coalesce(sv.service_id, pm.service_id, -2) AS service_id,
  greatest(coalesce(pm.m_from, pm.from_date, DATE '2000-01-01'), coalesce(pm.s_from, DATE '2000-01-01')) AS from_date,
  least(coalesce(pm.m_to, pm.to_date, DATE '2999-12-31'), coalesce(pm.s_to, DATE '2999-12-31')) AS to_date,
  CAST(coalesce(pm.m_amount, pm.tariff_amount) AS DECIMAL(18,2)) AS tariff_amount,
  CAST(coalesce(pm.m_price, pm.entered_price, pm.tariff_amount - pm.discount,
                pm.tariff_amount - pm.discount_pct) AS DECIMAL(18,2)) AS price,
  pm.inserted, pm.updated, pm.inserted_by, pm.updated_by
FROM pm
LEFT JOIN services sv ON sv.site_id = pm.m_site AND sv.service_code = pm.m_code
LEFT JOIN tariffs t ON t.site_id = pm.m_site AND t.service_code = pm.m_tariff
                   AND t.from_date <= pm.m_from AND pm.m_from < coalesce(t.to_date, DATE '2999-12-31')
