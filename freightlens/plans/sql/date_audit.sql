-- Tracker rows arriving from 2025-05-01 to 2025-12-31 with manual and feed dates side by side.
SELECT shipment_id, job_no, container_no, house_no, master_no, arrival,
       eta, eta_feed, datediff('day', eta, eta_feed) AS eta_gap,
       etd, etd_feed, datediff('day', etd, etd_feed) AS etd_gap
FROM tracker
WHERE arrival >= DATE '2025-05-01' AND arrival <= DATE '2025-12-31'
