-- Invoice-payment pairs linked by last settlement voucher in either direction.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
i AS (SELECT * FROM c WHERE type IN ('Customer', 'General journal') AND invoice IS NOT NULL),
p AS (SELECT * FROM c WHERE type = 'Payment')
SELECT DISTINCT i.record_id AS invoice_record_id, p.record_id AS payment_record_id, i.invoice, p.voucher AS payment_voucher
FROM i JOIN p ON i.company = p.company AND i.account = p.account
 AND (i.last_settlement_voucher = p.voucher OR p.last_settlement_voucher = i.voucher)
