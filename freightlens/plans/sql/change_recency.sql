-- How recently each shipment's dates last changed, at 2025-12-31.
WITH k AS (SELECT DISTINCT shipment_id, office FROM tracker),
c AS (SELECT shipment_id, office, MIN(CAST(created_at AS DATE)) AS f, MAX(created_at) AS l FROM date_changes GROUP BY ALL),
x AS (SELECT k.*, CASE WHEN c.l IS NULL OR CAST(c.l AS DATE) = c.f THEN NULL ELSE DATE '2025-12-31' - CAST(c.l AS DATE) END AS d
      FROM k LEFT JOIN c USING (shipment_id, office))
SELECT shipment_id, office, CASE WHEN d IS NULL THEN 'Initialized' WHEN d <= 1 THEN 'Last day' WHEN d <= 3 THEN 'Last 3 days'
                                 WHEN d <= 7 THEN 'Last 7 days' ELSE 'More than 7 days' END AS band
FROM x
