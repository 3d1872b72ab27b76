-- Ordered entity pairs per user of the intercompany report.
WITH e AS (SELECT company AS x FROM ledger_entries UNION SELECT account FROM ledger_entries WHERE length(account) <= 5),
g AS (SELECT DISTINCT * FROM (VALUES ('global@example.com', 'ALL'), ('local@example.com', 'GAE1')) t(email, entity)),
p AS (SELECT a.x AS entity_a, b.x AS entity_b FROM e a, e b WHERE a.x IS NOT NULL AND b.x IS NOT NULL)
SELECT DISTINCT g.email, p.entity_a, p.entity_b FROM g JOIN p ON g.entity = 'ALL' OR p.entity_a = g.entity OR p.entity_b = g.entity
