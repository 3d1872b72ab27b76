-- Rows whose automatic ETA lies in 2025-05-01 .. 2025-12-31.
SELECT shipment_id, container_no, COALESCE(eta_feed, eta) AS chosen_date FROM tracker
WHERE COALESCE(eta_feed, eta) BETWEEN DATE '2025-05-01' AND DATE '2025-12-31'
