-- Shipments by office and client with subtotals; containers only at client level.
WITH s AS (SELECT * FROM tracker WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT')
SELECT 'client' AS level, office, client_id, COUNT(DISTINCT job_no) AS shipments, COUNT(*) FILTER (WHERE container_no <> '') AS containers
FROM s GROUP BY office, client_id
UNION ALL SELECT 'office', office, NULL, COUNT(DISTINCT job_no), NULL FROM s GROUP BY office
UNION ALL SELECT 'total', NULL, NULL, COUNT(DISTINCT job_no), NULL FROM s
