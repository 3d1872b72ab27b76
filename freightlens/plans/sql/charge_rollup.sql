-- Charges per shipment in USD by category at the latest rate on or before 2025-12-31
-- (the largest rate when that day holds several).
WITH f AS (SELECT DISTINCT * FROM fx_rates WHERE to_currency = 'USD' AND rate_date <= DATE '2025-12-31'),
rates AS (SELECT from_currency AS currency, max(value) AS rate FROM f
          WHERE (from_currency, rate_date) IN (SELECT (from_currency, max(rate_date)) FROM f GROUP BY from_currency)
          GROUP BY from_currency),
i AS (SELECT c.shipment_id,
        CASE upper(trim(c.charge)) WHEN 'OCEAN FREIGHT' THEN 'freight' WHEN 'AIR FREIGHT' THEN 'freight'
          WHEN 'INLAND HAULAGE' THEN 'freight' WHEN 'THC ORIGIN' THEN 'origin' WHEN 'PICKUP' THEN 'origin'
          WHEN 'DOCUMENTATION FEE' THEN 'origin' WHEN 'THC DESTINATION' THEN 'destination'
          WHEN 'CUSTOMS CLEARANCE' THEN 'destination' WHEN 'DELIVERY' THEN 'destination'
          WHEN 'STORAGE' THEN 'ancillary' WHEN 'INSURANCE' THEN 'ancillary' END AS cat,
        CASE WHEN c.currency = 'USD' THEN 1 ELSE r.rate END AS rate, c.unit_price, c.quantity, c.currency
      FROM cost_items c LEFT JOIN rates r USING (currency)),
p AS (SELECT *, currency IS NOT NULL AND rate IS NOT NULL AS priced,
             CASE WHEN currency IS NOT NULL AND rate IS NOT NULL
                  THEN CAST(unit_price * quantity AS DECIMAL(23,8)) * CAST(rate AS DECIMAL(14,8)) END AS usd FROM i),
a AS (SELECT shipment_id,
        COALESCE(SUM(usd) FILTER (WHERE cat = 'origin'), 0) o, COALESCE(SUM(usd) FILTER (WHERE cat = 'destination'), 0) d,
        COALESCE(SUM(usd) FILTER (WHERE cat = 'freight'), 0) f, COALESCE(SUM(usd) FILTER (WHERE cat = 'ancillary'), 0) an,
        COUNT(*) FILTER (WHERE NOT priced) AS unpriced_items, COUNT(*) FILTER (WHERE cat IS NULL) AS unmapped_items
      FROM p GROUP BY shipment_id)
SELECT shipment_id, ROUND(o, 4) AS origin_usd, ROUND(d, 4) AS destination_usd, ROUND(f, 4) AS freight_usd,
       ROUND(an, 4) AS ancillary_usd, ROUND(o + d + f, 4) AS port_to_port_usd, ROUND(o + d + f + an, 4) AS total_usd,
       unpriced_items, unmapped_items
FROM a
