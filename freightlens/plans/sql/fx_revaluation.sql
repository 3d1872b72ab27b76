-- Revaluation in reporting currency attached to the invoice row it revalues.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
rv AS (SELECT company, account, last_settlement_voucher AS voucher, SUM(amount_reporting) AS rev FROM c
       WHERE type = 'Foreign currency revaluation' GROUP BY ALL)
SELECT i.record_id, CAST(COALESCE(rv.rev, 0) AS DECIMAL(18,4)) AS revaluation,
       CAST(i.amount_reporting + COALESCE(rv.rev, 0) AS DECIMAL(18,4)) AS reporting_total
FROM c i LEFT JOIN rv USING (company, account, voucher)
WHERE i.type IN ('Customer', 'General journal') AND i.invoice IS NOT NULL
