-- Invoice numbers of DXB and AUH reduced to two dash parts, the second padded to six digits.
SELECT DISTINCT invoice,
  CASE WHEN split_part(invoice, '-', 2) IN ('DXB', 'AUH')
       THEN split_part(invoice, '-', 1) || '-' || lpad(split_part(invoice, '-', 3), 6, '0') ELSE invoice END AS normalized
FROM ledger_entries WHERE invoice IS NOT NULL
