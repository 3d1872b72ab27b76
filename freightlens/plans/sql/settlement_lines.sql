-- Settlement rows paying invoices, without credit notes and reversals.
SELECT record_id, invoice, amount, last_settlement FROM ledger_entries
WHERE type = 'Settlement' AND amount < 0 AND invoice IS NOT NULL AND NOT contains(invoice, '-CN-')
  AND (description IS NULL OR NOT contains(description, 'rev'))
