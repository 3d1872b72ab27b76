-- Transit days per lane, mode and month of arrival against the smallest target of the lane.
WITH shipments AS (
  SELECT shipment_id, upper(trim(split_part(service, '_', 1))) AS mode, upper(trim(origin_port)) AS origin_port,
         upper(trim(destination_port)) AS destination_port, max(arrival) AS arrived, max(arrival) - min(loading) AS days
  FROM tracker GROUP BY ALL HAVING max(arrival) - min(loading) IS NOT NULL
), targets AS (
  SELECT upper(trim(mode)) AS mode, upper(trim(origin_port)) AS origin_port, upper(trim(destination_port)) AS destination_port,
         min(days) AS target_days
  FROM transit_targets GROUP BY ALL
)
SELECT s.mode, s.origin_port, s.destination_port, CAST(date_trunc('month', arrived) AS DATE) AS month, count(*) AS shipments,
       avg(days) AS avg_days, target_days,
       CASE WHEN target_days IS NOT NULL THEN count(*) FILTER (days > target_days) END AS late,
       CASE WHEN target_days IS NOT NULL THEN count(*) FILTER (days > target_days) / count(*) END AS late_share
FROM shipments s LEFT JOIN targets t
  ON s.mode = t.mode AND s.origin_port = t.origin_port AND s.destination_port = t.destination_port
GROUP BY s.mode, s.origin_port, s.destination_port, date_trunc('month', arrived), target_days
