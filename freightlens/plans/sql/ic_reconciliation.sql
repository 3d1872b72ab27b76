-- Intercompany documents of both ledgers, added up per side and compared.
WITH v AS (SELECT coalesce(invoice, voucher) AS document, company AS vendor, account AS client, count(*) AS n, sum(amount_reporting) AS amount
           FROM ledger_entries WHERE side = 'customer' AND type IN ('Customer', 'General journal') AND length(account) <= 4 GROUP BY ALL),
c AS (SELECT coalesce(invoice, voucher) AS document, account AS vendor, company AS client, count(*) AS n, sum(amount_reporting) AS amount
      FROM ledger_entries WHERE side = 'vendor' AND type IN ('Vendor', 'General journal') AND length(account) <= 4 GROUP BY ALL)
SELECT document, vendor, client, coalesce(v.n, 0) AS vendor_rows, coalesce(c.n, 0) AS client_rows, coalesce(v.amount, 0) AS vendor_amount,
       coalesce(c.amount, 0) AS client_amount, coalesce(v.amount, 0) - coalesce(c.amount, 0) AS difference,
       CASE WHEN c.n IS NULL THEN 'vendor only' WHEN v.n IS NULL THEN 'client only' WHEN v.amount = c.amount THEN 'equal' ELSE 'different' END AS status
FROM v FULL JOIN c USING (document, vendor, client)
