-- Tracker rows in the client scope since 2025-05-01.
SELECT shipment_id, job_no, container_no, created, operational_status, line_of_business FROM tracker
WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT'
