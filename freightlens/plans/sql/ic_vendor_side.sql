-- Intercompany documents on the seller's customer ledger with the shared key.
SELECT record_id, CASE WHEN type = 'Customer' THEN 'manual' ELSE 'auto' END AS entry, company AS vendor, account AS client,
       COALESCE(invoice, voucher) AS document,
       sha256(COALESCE(invoice, voucher) || '_' || company || '-' || account) AS ic_key,
       COALESCE(contains(COALESCE(invoice, voucher), '-CN-'), false) AS credit_note, amount, amount_reporting
FROM ledger_entries WHERE side = 'customer' AND type IN ('Customer', 'General journal') AND length(account) <= 4
