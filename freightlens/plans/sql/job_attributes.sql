-- First non-blank attributes per in-scope job and client (the minimum, blank text skipped).
WITH s AS (
  SELECT * FROM tracker
  WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL
    AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> ''
    AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT')
SELECT job_no, client_id,
       min(CASE WHEN house_no <> '' THEN house_no END) AS house_no,
       min(CASE WHEN master_no <> '' THEN master_no END) AS master_no,
       min(CASE WHEN carrier <> '' THEN carrier END) AS carrier,
       min(CASE WHEN vessel <> '' THEN vessel END) AS vessel,
       min(eta) AS eta, min(etd) AS etd,
       min(CASE WHEN container_no <> '' THEN container_no END) AS container_no
FROM s GROUP BY job_no, client_id
