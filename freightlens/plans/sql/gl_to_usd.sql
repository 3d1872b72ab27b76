-- Journal amounts in USD at the same-day rate, else the reporting amount.
WITH r AS (SELECT from_currency AS currency, rate_date AS accounting_date, MAX(value) AS rate FROM fx_rates
           WHERE to_currency = 'USD' GROUP BY ALL),
j AS (SELECT j.*, CASE WHEN j.currency = 'USD' THEN 1 ELSE r.rate END AS rt FROM journal j LEFT JOIN r USING (currency, accounting_date))
SELECT record_id, CAST(CASE WHEN rt IS NOT NULL THEN ROUND(amount * rt, 3) ELSE ROUND(amount_reporting, 3) END AS DECIMAL(18,3)) AS usd,
       rt IS NOT NULL AS rated
FROM j
