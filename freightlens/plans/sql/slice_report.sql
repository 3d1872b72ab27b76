-- What each picker of the tracking report still offers under the dates, the search and the other pickers' lists.
WITH shown AS (
  SELECT *, split_part(service, '_', 1) AS mode FROM tracker
  WHERE created >= DATE '2025-05-01' AND job_no <> '' AND upper(trim(operational_status)) <> 'CANCELLED'
    AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT'
    AND eta BETWEEN DATE '2025-06-01' AND DATE '2025-12-31' AND contains(lower(house_no), 'hb')
)
SELECT 'line_of_business' AS picker, CAST(line_of_business AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE mode IN ('SEA', 'AIR') AND line_of_business IS NOT NULL AND CAST(line_of_business AS VARCHAR) <> '' GROUP BY ALL
UNION ALL
SELECT 'origin_port' AS picker, CAST(origin_port AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE line_of_business = 'Freight Forwarding' AND mode IN ('SEA', 'AIR') AND origin_port IS NOT NULL AND CAST(origin_port AS VARCHAR) <> '' GROUP BY ALL
UNION ALL
SELECT 'destination_port' AS picker, CAST(destination_port AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE line_of_business = 'Freight Forwarding' AND mode IN ('SEA', 'AIR') AND destination_port IS NOT NULL AND CAST(destination_port AS VARCHAR) <> '' GROUP BY ALL
UNION ALL
SELECT 'operational_status' AS picker, CAST(operational_status AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE line_of_business = 'Freight Forwarding' AND mode IN ('SEA', 'AIR') AND operational_status IS NOT NULL AND CAST(operational_status AS VARCHAR) <> '' GROUP BY ALL
UNION ALL
SELECT 'client_id' AS picker, CAST(client_id AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE line_of_business = 'Freight Forwarding' AND mode IN ('SEA', 'AIR') AND client_id IS NOT NULL AND CAST(client_id AS VARCHAR) <> '' GROUP BY ALL
UNION ALL
SELECT 'mode' AS picker, CAST(mode AS VARCHAR) AS value, count(DISTINCT job_no) AS shipments
FROM shown WHERE line_of_business = 'Freight Forwarding' AND mode IS NOT NULL AND CAST(mode AS VARCHAR) <> '' GROUP BY ALL
