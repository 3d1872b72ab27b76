-- Shipments, tracked share, ETA slip and transit exceptions per master carrier and month, as of 2025-12-31.
WITH listed AS (
  SELECT * FROM carriers QUALIFY row_number() OVER (PARTITION BY code ORDER BY carrier_id) = 1
), shipments AS (
  SELECT shipment_id, coalesce(nullif(master_carrier, ''), nullif(name, ''), nullif(carrier, ''), 'NA') AS carrier,
         CAST(date_trunc('month', created) AS DATE) AS month, max(eta_feed) - max(eta) AS slip,
         coalesce(bool_or(feed_id <> ''), false) AS tracked, min(loading) AS departed, max(arrival) AS arrived
  FROM tracker LEFT JOIN listed ON carrier = code AND code <> ''
  GROUP BY ALL
)
SELECT carrier, month, count(*) AS shipments, count(*) FILTER (tracked) / count(*) AS tracked_share,
       count(*) FILTER (slip <= 0) AS on_time, count(*) FILTER (slip BETWEEN 1 AND 3) AS slip_1_3,
       count(*) FILTER (slip > 3) AS slip_over_3, count(*) FILTER (slip IS NULL) AS slip_unknown, median(slip) AS median_slip,
       count(*) FILTER (slip > 3 AND departed <= DATE '2025-12-31' AND (arrived IS NULL OR arrived > DATE '2025-12-31'))
         AS transit_exceptions
FROM shipments GROUP BY carrier, month
