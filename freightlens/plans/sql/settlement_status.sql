-- Settlement status, automatic and intercompany flags of customer invoice rows.
SELECT record_id,
  CASE WHEN amount + settled = 0 AND amount <> 0 AND sign(settled) = -sign(amount) THEN 'CANCELLED'
       WHEN settled = amount AND amount <> 0 THEN 'SETTLED'
       WHEN abs(settled) > 0 AND abs(settled) < abs(amount) AND sign(settled) = sign(amount) THEN 'PARTIALLY SETTLED'
       ELSE 'UNSETTLED' END AS status,
  COALESCE(contains(voucher, 'LOG'), false) AS auto,
  COALESCE(length(company) <= 4 AND length(account) <= 4, false) AS intercompany
FROM ledger_entries WHERE side = 'customer' AND type IN ('Customer', 'General journal') AND invoice IS NOT NULL
