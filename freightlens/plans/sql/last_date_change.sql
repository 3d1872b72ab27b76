-- Last change date per shipment and office, or Initialized.
WITH k AS (SELECT DISTINCT shipment_id, office FROM tracker),
c AS (SELECT shipment_id, office, COUNT(*) AS n, MIN(CAST(created_at AS DATE)) AS f, MAX(created_at) AS l FROM date_changes GROUP BY ALL)
SELECT k.shipment_id, k.office, COALESCE(c.n, 0) AS changes,
       CASE WHEN c.l IS NULL OR CAST(c.l AS DATE) = c.f THEN 'Initialized' ELSE strftime(c.l, '%Y-%m-%d') END AS last_change
FROM k LEFT JOIN c USING (shipment_id, office)
