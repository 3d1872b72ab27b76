-- Payment count, total and last payment per linked invoice row.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
i AS (SELECT * FROM c WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL),
p AS (SELECT * FROM c WHERE type = 'Payment'),
x AS (SELECT DISTINCT i.record_id AS iid, p.record_id AS pid, p.amount, p.voucher, p.voucher_date
      FROM i JOIN p ON i.company = p.company AND i.account = p.account
       AND (i.last_settlement_voucher = p.voucher OR p.last_settlement_voucher = i.voucher)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY iid ORDER BY voucher_date DESC NULLS LAST, voucher DESC) rn FROM x)
SELECT iid AS invoice_record_id, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(18,4)) AS paid,
       MAX(voucher) FILTER (WHERE rn = 1) AS last_payment_voucher, MAX(voucher_date) FILTER (WHERE rn = 1) AS last_payment_date
FROM r GROUP BY iid
