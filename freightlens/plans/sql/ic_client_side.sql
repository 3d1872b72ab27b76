-- Intercompany documents on the buyer's vendor ledger, keyed like the vendor side.
SELECT record_id, CASE WHEN type = 'Vendor' THEN 'manual' ELSE 'auto' END AS entry, account AS vendor, company AS client,
       COALESCE(invoice, voucher) AS document,
       sha256(COALESCE(invoice, voucher) || '_' || account || '-' || company) AS ic_key,
       COALESCE(contains(COALESCE(invoice, voucher), '-CN-'), false) AS credit_note, amount, amount_reporting
FROM ledger_entries WHERE side = 'vendor' AND type IN ('Vendor', 'General journal') AND length(account) <= 4
