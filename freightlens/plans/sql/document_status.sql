-- Presence flags of a freight order's documents.
SELECT fo_id,
       CASE WHEN requisition_no IS NULL THEN 'Pending' ELSE 'Logged' END AS requisition_status,
       CASE WHEN service_po_no IS NULL THEN 'Pending' ELSE 'Received' END AS service_po_status,
       CASE WHEN receipt_no IS NOT NULL THEN 'Complete' ELSE 'Pending' END AS receipt_status,
       CASE WHEN pre_alert_at IS NOT NULL THEN 'Yes' ELSE 'No' END AS pre_alert
FROM freight_orders
