-- Semicolon lists of containers, types, jobs and vessels per client.
SELECT client_id,
  string_agg(DISTINCT container_no, '; ' ORDER BY container_no) FILTER (WHERE container_no <> '') AS containers,
  string_agg(DISTINCT container_type, '; ' ORDER BY container_type) FILTER (WHERE container_type <> '') AS container_types,
  string_agg(DISTINCT job_no, '; ' ORDER BY job_no) FILTER (WHERE job_no <> '') AS jobs,
  string_agg(DISTINCT vessel, '; ' ORDER BY vessel) FILTER (WHERE vessel <> '') AS vessels
FROM tracker WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT' GROUP BY client_id
