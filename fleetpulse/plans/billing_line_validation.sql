-- Service lines per kind and first issue.
SELECT kind,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stays s WHERE s.source_stay_id = l.source_stay_id) THEN 'no_stay'
            WHEN from_date IS NULL OR to_date IS NULL THEN 'missing_date'
            WHEN from_date > to_date THEN 'reversed'
            WHEN from_date = to_date THEN 'empty'
            WHEN service_id IS NULL OR service_id NOT IN (SELECT service_id FROM services) THEN 'unknown_service'
            WHEN tariff_id IS NULL OR tariff_id NOT IN (SELECT tariff_id FROM tariffs) THEN 'unknown_tariff'
            ELSE 'ok' END AS issue,
       count(*) AS lines
FROM stay_services l GROUP BY ALL
