-- Container rows per office and client: all, 20 ft and 40 ft.
SELECT office, client_id, COUNT(*) FILTER (WHERE container_no <> '') AS containers,
       COUNT(*) FILTER (WHERE container_no <> '' AND starts_with(container_type, '20')) AS c20,
       COUNT(*) FILTER (WHERE container_no <> '' AND starts_with(container_type, '40')) AS c40
FROM tracker WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT' GROUP BY office, client_id
