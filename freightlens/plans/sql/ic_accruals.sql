-- Accrual entries between entities without year-end vouchers.
WITH k AS (SELECT * FROM journal WHERE main_account = 215500 AND counterparty IS NOT NULL AND counterparty <> ''
           AND NOT regexp_matches(voucher, '^ye[0-9]{2}', 'i'))
SELECT record_id, voucher, entity, counterparty, amount_reporting, COUNT(*) OVER (PARTITION BY voucher) AS rows_per_voucher FROM k
