-- Intercompany payments by side outside the loan accounts.
SELECT record_id, CASE WHEN lower(voucher) LIKE 'bvp%' THEN 'client' ELSE 'vendor' END AS side, entity, counterparty, amount
FROM journal WHERE main_account NOT IN (131010, 131020, 131030, 231010, 231020, 231030)
  AND counterparty IS NOT NULL AND counterparty <> '' AND (lower(voucher) LIKE 'bvp%' OR lower(voucher) LIKE 'bcr%')
