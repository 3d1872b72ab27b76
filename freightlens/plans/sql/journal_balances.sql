-- External journal rows without an invoice that still count as receivable.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
rv AS (SELECT company, account, last_settlement_voucher AS voucher, SUM(amount_reporting) AS rev FROM c
       WHERE type = 'Foreign currency revaluation' GROUP BY ALL)
SELECT j.record_id, 'JOURNAL' AS block, j.amount, CAST(j.amount - j.settled AS DECIMAL(18,4)) AS open_amount,
       CAST(j.amount_reporting + COALESCE(rv.rev, 0) AS DECIMAL(18,4)) AS reporting_amount
FROM c j LEFT JOIN rv USING (company, account, voucher)
WHERE j.type = 'General journal' AND j.invoice IS NULL AND length(j.account) > 4
  AND (j.amount > 0 OR (j.amount < 0 AND j.settled < 0))
