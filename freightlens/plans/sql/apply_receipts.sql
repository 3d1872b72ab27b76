-- Open receipts applied to open invoices in turn: overlaps of two running totals per account and currency.
WITH docs AS (
  SELECT company, account, currency, record_id, due, voucher_date, amount - settled AS left_open,
         type IN ('Customer', 'General journal') AND invoice IS NOT NULL AND amount - settled > 0 AS is_invoice,
         type = 'Payment' AND amount - settled < 0 AS is_receipt
  FROM ledger_entries WHERE side = 'customer'),
i AS (SELECT *, sum(left_open) OVER (PARTITION BY company, account, currency ORDER BY due NULLS LAST, record_id) AS hi
      FROM docs WHERE is_invoice),
r AS (SELECT *, -sum(left_open) OVER (PARTITION BY company, account, currency ORDER BY voucher_date NULLS LAST, record_id) AS hi
      FROM docs WHERE is_receipt)
SELECT i.record_id AS invoice_record_id, r.record_id AS receipt_record_id, company, account, currency,
       least(i.hi, r.hi) - greatest(i.hi - i.left_open, r.hi + r.left_open) AS applied, i.hi - least(i.hi, r.hi) AS still_open
FROM i JOIN r USING (company, account, currency)
WHERE least(i.hi, r.hi) > greatest(i.hi - i.left_open, r.hi + r.left_open)
