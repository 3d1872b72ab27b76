-- Account manager in force on each journal entry's accounting date; a change to no manager counts.
WITH s AS (SELECT job_no, arg_min(client_id, shipment_id) AS client_id, min(shipment_id) AS shipment_id
           FROM shipments WHERE job_no IS NOT NULL GROUP BY job_no),
c AS (SELECT *, LEAD(changed_at) OVER (PARTITION BY client_id ORDER BY changed_at, change_id) AS next_at FROM manager_changes),
j AS (SELECT j.record_id, s.client_id, s.shipment_id, CAST(j.accounting_date AS TIMESTAMP) AS t FROM journal j JOIN s USING (job_no))
SELECT j.record_id, j.client_id, CASE WHEN c.change_id IS NULL THEN p.account_manager ELSE c.new_manager END AS manager
FROM j JOIN shipments p USING (shipment_id)
LEFT JOIN c ON c.client_id = j.client_id AND c.changed_at <= j.t AND (c.next_at IS NULL OR j.t < c.next_at)
