-- Gross profit per accounting date, shipment and manager.
WITH r AS (SELECT from_currency AS currency, rate_date AS accounting_date, MAX(value) AS rate FROM fx_rates
           WHERE to_currency = 'USD' GROUP BY ALL),
s AS (SELECT job_no, MIN(shipment_id) AS shipment_id, arg_min(account_manager, shipment_id) AS manager FROM shipments GROUP BY job_no),
j AS (SELECT j.accounting_date, j.main_account, s.shipment_id, s.manager,
             CAST(CASE WHEN (CASE WHEN j.currency = 'USD' THEN 1 ELSE r.rate END) IS NOT NULL
                       THEN ROUND(j.amount * (CASE WHEN j.currency = 'USD' THEN 1 ELSE r.rate END), 3)
                       ELSE ROUND(j.amount_reporting, 3) END AS DECIMAL(18,3)) AS usd
      FROM journal j JOIN s USING (job_no) LEFT JOIN r USING (currency, accounting_date)
      WHERE j.main_account BETWEEN 400000 AND 599999)
SELECT accounting_date, shipment_id, manager,
       CAST(COALESCE(SUM(usd) FILTER (WHERE main_account < 500000), 0) AS DECIMAL(18,3)) AS revenue,
       CAST(SUM(usd) AS DECIMAL(18,3)) AS gp, COUNT(*) AS entries
FROM j GROUP BY ALL
