-- Unapplied cash in four blocks.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
inv AS (SELECT DISTINCT company, account FROM c WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL),
adv AS (SELECT company, account FROM c GROUP BY company, account
        HAVING COUNT(*) FILTER (WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL) = 0
           AND COUNT(*) FILTER (WHERE type = 'Foreign currency revaluation') = 0),
b AS (
  SELECT c.*, 'OPEN_RECEIPT' AS block FROM c SEMI JOIN inv USING (company, account)
   WHERE type = 'Payment' AND (voucher LIKE 'BCR%' OR voucher LIKE 'CCR%') AND settled <> amount
  UNION ALL SELECT c.*, 'RECENT_PAYMENT' FROM c WHERE voucher LIKE 'BVP%' AND amount < 0 AND voucher_date >= DATE '2025-01-01'
  UNION ALL SELECT c.*, 'ADVANCE_ACCOUNT' FROM c SEMI JOIN adv USING (company, account) WHERE type = 'Payment'
  UNION ALL SELECT c.*, 'OPEN_JOURNAL' FROM c WHERE type = 'General journal' AND invoice IS NULL AND length(account) > 4
   AND amount < 0 AND settled = 0)
SELECT record_id, block, company, account, amount, CAST(amount - settled AS DECIMAL(18,4)) AS net FROM b
