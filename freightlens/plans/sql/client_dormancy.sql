-- First shipment, previous shipping day per client and manager, and the eight-month trigger.
WITH d AS (SELECT * FROM shipments WHERE operational_date IS NOT NULL),
x AS (SELECT d.shipment_id, d.client_id, d.operational_date AS od,
        MIN(d.operational_date) OVER (PARTITION BY d.client_id) AS first_shipment,
        (SELECT MAX(e.operational_date) FROM d e WHERE e.client_id = d.client_id
           AND e.account_manager IS NOT DISTINCT FROM d.account_manager AND e.operational_date < d.operational_date) AS previous
      FROM d)
SELECT shipment_id, client_id, first_shipment, previous,
       COALESCE(previous IS NOT NULL AND 12 * (year(od) - year(previous)) + month(od) - month(previous)
                - CASE WHEN day(od) < day(previous) THEN 1 ELSE 0 END >= 8, false) AS trigger
FROM x
