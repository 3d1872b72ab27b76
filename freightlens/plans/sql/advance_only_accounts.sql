-- Accounts holding only advances, as zero ADVANCE rows dated 1 January 2025.
SELECT company, account, 'ADVANCE' AS block, CAST(0 AS DECIMAL(18,4)) AS amount, DATE '2025-01-01' AS voucher_date,
       COUNT(*) AS rows, CAST(SUM(amount - settled) FILTER (WHERE type = 'Payment') AS DECIMAL(18,4)) AS open_payments
FROM ledger_entries WHERE side = 'customer' GROUP BY company, account
HAVING COUNT(*) FILTER (WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL) = 0
   AND COUNT(*) FILTER (WHERE type = 'Foreign currency revaluation') = 0
