-- Service, mode, direction, ports, country, incoterms and cargo measures; the document wins once a job exists.
WITH d AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders),
s AS (SELECT *, coalesce(j->>'$.service', service) AS svc FROM d)
SELECT fo_id, svc AS service,
  CASE WHEN instr(svc, '_') > 0 THEN split_part(svc, '_', 1) END AS mode,
  CASE WHEN instr(svc, '_') > 0 THEN substr(svc, instr(svc, '_') + 1) END AS direction,
  CASE WHEN job_no IS NOT NULL THEN coalesce(j->>'$.origin_port', origin_port) ELSE origin_port END AS origin_port,
  CASE WHEN job_no IS NOT NULL THEN coalesce(j->>'$.destination_port', destination_port) ELSE destination_port END AS destination_port,
  CASE WHEN job_no IS NOT NULL THEN coalesce(j->>'$.destination_country', destination_country) ELSE destination_country END
    AS destination_country,
  CASE WHEN job_no IS NOT NULL THEN coalesce(j->>'$.shipping_terms', incoterms) ELSE incoterms END AS incoterms,
  j->>'$.house_no' AS house_no, j->>'$.master_no' AS master_no,
  TRY_CAST(j->>'$.gross_weight' AS DECIMAL(18,4)) AS gross_weight,
  TRY_CAST(j->>'$.gross_volume' AS DECIMAL(18,4)) AS gross_volume,
  TRY_CAST(j->>'$.chargeable_weight' AS DECIMAL(18,4)) AS chargeable_weight,
  requisition_date + 2 AS received_date
FROM s
