-- Dated shipments with lane, yearly client count and margin.
SELECT shipment_id, client_id, origin || '-' || destination AS trade_lane, CAST(year(operational_date) AS INTEGER) AS year,
       COUNT(*) OVER (PARTITION BY client_id, year(operational_date)) AS shipments_in_year, revenue, profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM shipments WHERE operational_date IS NOT NULL
