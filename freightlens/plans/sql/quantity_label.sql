-- Shipped quantity, or a sorted PO - item - quantity list, per freight order.
WITH k AS (SELECT DISTINCT * FROM po_links),
r AS (SELECT k.fo_id, k.quantity, l.po_no, l.item_code FROM k JOIN po_lines l USING (line_id)),
t AS (SELECT *, CASE WHEN CAST(quantity AS VARCHAR) LIKE '%.%'
                     THEN rtrim(rtrim(CAST(quantity AS VARCHAR), '0'), '.') ELSE CAST(quantity AS VARCHAR) END AS q FROM r)
SELECT fo_id, COUNT(*) AS links,
       CASE WHEN COUNT(*) = 1 THEN MIN(q)
            ELSE string_agg(po_no || ' - ' || item_code || ' - ' || q, ', ' ORDER BY po_no || ' - ' || item_code || ' - ' || q) END AS label
FROM t GROUP BY fo_id
