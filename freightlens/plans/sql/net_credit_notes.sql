-- Credit notes netted onto the manual invoices they settle.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
cn AS (SELECT company, account, last_settlement_voucher AS voucher, SUM(amount) AS credit FROM c
       WHERE invoice LIKE '%-CN-%' AND last_settlement_voucher IS NOT NULL GROUP BY ALL),
m AS (SELECT * FROM c WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL
      AND NOT COALESCE(contains(voucher, 'LOG'), false) AND NOT contains(invoice, '-CN-'))
SELECT m.record_id, m.amount, CAST(COALESCE(cn.credit, 0) AS DECIMAL(18,4)) AS credit_notes,
       CAST(m.amount + COALESCE(cn.credit, 0) AS DECIMAL(18,4)) AS net_amount
FROM m LEFT JOIN cn USING (company, account, voucher)
