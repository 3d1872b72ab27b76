-- Credit notes of manual and settlement sums of automatic intercompany documents.
WITH c AS (SELECT * FROM ledger_entries WHERE side = 'customer'),
d AS (SELECT * FROM c WHERE type IN ('Customer', 'General journal') AND length(account) <= 4),
cn AS (SELECT company, account, last_settlement_voucher AS voucher, SUM(amount) AS s FROM c WHERE invoice LIKE '%-CN-%' GROUP BY ALL),
st AS (SELECT company, account, last_settlement_voucher AS voucher, SUM(amount) FILTER (WHERE amount > 0) AS pos,
              SUM(amount) FILTER (WHERE amount < 0) AS neg FROM c WHERE type = 'Settlement' GROUP BY ALL)
SELECT d.record_id,
       CAST(CASE WHEN d.type = 'Customer' THEN COALESCE(cn.s, 0) END AS DECIMAL(18,4)) AS credit_notes,
       CAST(CASE WHEN d.type = 'General journal' AND contains(d.voucher, 'LOG') THEN COALESCE(st.pos, 0) END AS DECIMAL(18,4)) AS settled_positive,
       CAST(CASE WHEN d.type = 'General journal' AND contains(d.voucher, 'LOG') THEN COALESCE(st.neg, 0) END AS DECIMAL(18,4)) AS settled_negative
FROM d LEFT JOIN cn USING (company, account, voucher) LEFT JOIN st USING (company, account, voucher)
