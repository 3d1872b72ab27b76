-- Gross profit by manager, month and lifecycle, with the part whose invoices were all settled or paid in time.
WITH gp_per_shipment AS (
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
),
client_lifecycle AS (
WITH d AS (SELECT * FROM shipments WHERE operational_date IS NOT NULL),
x AS (SELECT d.shipment_id, d.client_id, d.operational_date AS od,
        MIN(d.operational_date) OVER (PARTITION BY d.client_id) AS fs,
        (SELECT MAX(e.operational_date) FROM d e WHERE e.client_id = d.client_id
           AND e.account_manager IS NOT DISTINCT FROM d.account_manager AND e.operational_date < d.operational_date) AS pv
      FROM d),
t AS (SELECT *, COALESCE(pv IS NOT NULL AND 12 * (year(od) - year(pv)) + month(od) - month(pv)
                - CASE WHEN day(od) < day(pv) THEN 1 ELSE 0 END >= 8, false) AS trig,
             12 * (2025 - year(fs)) + 12 - month(fs) - CASE WHEN 31 < day(fs) THEN 1 ELSE 0 END AS age FROM x),
r AS (SELECT a.*, EXISTS (SELECT 1 FROM t b WHERE b.client_id = a.client_id AND b.trig
                            AND b.od >= a.od - INTERVAL 12 MONTH AND b.od <= a.od) AS recent FROM t a)
SELECT shipment_id, CAST(age AS INTEGER) AS age,
       CASE WHEN age <= 12 OR recent THEN 'NEW' WHEN age > 12 AND age < 36 THEN 'MATURE 12-36'
            WHEN age > 36 THEN 'MATURE 36+' ELSE 'NA' END AS lifecycle
FROM r
),
commission_invoices AS (
WITH s AS (SELECT invoice, amount, last_settlement FROM ledger_entries
           WHERE type = 'Settlement' AND amount < 0 AND invoice IS NOT NULL AND NOT contains(invoice, '-CN-')
             AND (description IS NULL OR NOT contains(description, 'rev'))),
i AS (SELECT *, CASE WHEN year(TRY_CAST(trim(due_date) AS DATE)) <= 2100 THEN TRY_CAST(trim(due_date) AS DATE) END AS due FROM invoices),
a AS (SELECT i.invoice_id, i.total, i.due, i.account, i.voided, COALESCE(SUM(s.amount), 0) AS st, MAX(s.last_settlement) AS ls,
             COALESCE(bool_or(s.last_settlement - i.due <= 60), false) AS paid
      FROM i LEFT JOIN s ON s.invoice = i.serial_no GROUP BY ALL)
SELECT invoice_id, CAST(st AS DECIMAL(18,4)) AS settled_total, total + st = 0 AS fully_settled,
       COALESCE(total + st = 0 AND ls - due <= 60, false) AS settled_within_60, paid AS paid_within_60,
       COALESCE(length(account) <= 4, false) AS intercompany, voided AS void
FROM a
),
serials AS (SELECT DISTINCT shipment_id, trim(unnest(string_split(split_part(invoice_serials, ' / ', 1), ', '))) AS serial_no FROM shipments),
paid AS (SELECT shipment_id, bool_and(settled_within_60) AS settled, bool_and(paid_within_60) AS paid
         FROM serials JOIN invoices USING (serial_no) JOIN commission_invoices USING (invoice_id) WHERE NOT voided AND serial_no <> '' GROUP BY shipment_id)
SELECT manager, date_trunc('month', accounting_date)::DATE AS month, coalesce(lifecycle, 'NA') AS lifecycle, count(DISTINCT shipment_id) AS shipments,
       coalesce(sum(gp), 0) AS gp, coalesce(sum(gp) FILTER (settled), 0) AS gp_settled_60, coalesce(sum(gp) FILTER (paid), 0) AS gp_paid_60
FROM gp_per_shipment LEFT JOIN client_lifecycle USING (shipment_id) LEFT JOIN paid USING (shipment_id) GROUP BY 1, 2, 3
