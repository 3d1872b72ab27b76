-- Settlement timing flags of issued invoices.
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
