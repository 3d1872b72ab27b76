-- Shipments and container rows the clients of token |42|1007| see by manual ETA in 2025-05-01 .. 2025-12-31.
SELECT client_id, COUNT(DISTINCT job_no) AS shipments, COUNT(*) FILTER (WHERE container_no <> '') AS containers
FROM tracker WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT' AND client_id IN (42, 1007) AND eta BETWEEN DATE '2025-05-01' AND DATE '2025-12-31'
GROUP BY client_id
