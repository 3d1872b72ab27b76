-- Lifecycle of each shipment's client at 2025-12-31.
WITH d AS (SELECT * FROM shipments WHERE operational_date IS NOT NULL),
x AS (SELECT d.shipment_id, d.client_id, d.operational_date AS od,
        MIN(d.operational_date) OVER (PARTITION BY d.client_id) AS fs,
        (SELECT MAX(e.operational_date) FROM d e WHERE e.client_id = d.client_id
           AND e.account_manager IS NOT DISTINCT FROM d.account_manager AND e.operational_date < d.operational_date) AS pv
      FROM d),
t AS (SELECT *, COALESCE(pv IS NOT NULL AND 12 * (year(od) - year(pv)) + month(od) - month(pv)
                - CASE WHEN day(od) < day(pv) THEN 1 ELSE 0 END >= 8, false) AS trig,
             12 * (2025 - year(fs)) + 12 - month(fs) - CASE WHEN 31 < day(fs) THEN 1 ELSE 0 END AS age FROM x),
r AS (SELECT a.*, EXISTS (SELECT 1 FROM t b WHERE b.client_id = a.client_id AND b.trig
                            AND b.od >= a.od - INTERVAL 12 MONTH AND b.od <= a.od) AS recent FROM t a)
SELECT shipment_id, CAST(age AS INTEGER) AS age,
       CASE WHEN age <= 12 OR recent THEN 'NEW' WHEN age > 12 AND age < 36 THEN 'MATURE 12-36'
            WHEN age > 36 THEN 'MATURE 36+' ELSE 'NA' END AS lifecycle
FROM r
