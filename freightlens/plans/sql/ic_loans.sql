-- Intercompany loan entries with NA for a missing counterparty.
WITH k AS (SELECT *, CASE WHEN counterparty IS NULL OR trim(counterparty) = '' THEN 'NA' ELSE counterparty END AS cp
           FROM journal WHERE main_account IN (131010, 131020, 131030, 231010, 231020, 231030))
SELECT record_id, entity, cp AS counterparty, main_account, amount, sha256(voucher || '_' || entity || '-' || cp) AS ic_key FROM k
