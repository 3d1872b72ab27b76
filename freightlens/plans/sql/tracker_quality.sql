-- Data-quality flags per tracker row.
SELECT shipment_id, container_no, COALESCE(feed_id <> '', false) AS tracked,
       COALESCE(loading > DATE '2025-12-31' OR arrival > DATE '2025-12-31', false) AS future_actual,
       COALESCE(master_no <> '', false) AND eta IS NULL AS missing_eta,
       COALESCE(master_no <> '', false) AND etd IS NULL AS missing_etd,
       CAST(COALESCE(eta_feed, eta) + INTERVAL 10 DAY AS DATE) AS eta_plus_10
FROM tracker
