-- Customs values per shipment at the latest rates up to 2025-09-30.
WITH r AS (SELECT from_currency, to_currency, max(value) AS rate FROM fx_rates f
           WHERE rate_date = (SELECT max(rate_date) FROM fx_rates g WHERE g.from_currency = f.from_currency
                              AND g.to_currency = f.to_currency AND g.rate_date <= DATE '2025-09-30') GROUP BY ALL),
d AS (SELECT shipment_id, value, CASE currency WHEN 'AED' THEN 1 ELSE b.rate END AS base, CASE currency WHEN 'USD' THEN 1 ELSE u.rate END AS usd
      FROM customs_declarations c LEFT JOIN r b ON b.from_currency = c.currency AND b.to_currency = 'AED'
      LEFT JOIN r u ON u.from_currency = c.currency AND u.to_currency = 'USD'
      WHERE c.value IS NOT NULL AND entry_date IS NOT NULL AND currency IS NOT NULL)
SELECT shipment_id, count(*) AS declarations, round(sum(value::DECIMAL(24, 4) * base::DECIMAL(14, 8)), 4) AS base_value,
       round(sum(value::DECIMAL(24, 4) * usd::DECIMAL(14, 8)), 4) AS usd_value, count(*) FILTER (base IS NULL OR usd IS NULL) AS unrated
FROM d GROUP BY shipment_id
