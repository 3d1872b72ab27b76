-- One row per live freight order led by its earliest-need-by line.
WITH k AS (SELECT DISTINCT * FROM po_links),
r AS (SELECT k.fo_id, k.line_id, k.quantity, l.po_no, l.need_by FROM k JOIN po_lines l USING (line_id)
      JOIN freight_orders f USING (fo_id) WHERE f.deleted_at IS NULL),
p AS (SELECT fo_id, line_id, po_no, need_by FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY fo_id ORDER BY need_by ASC NULLS LAST, line_id) rn FROM r) WHERE rn = 1),
a AS (SELECT fo_id, COUNT(DISTINCT line_id) AS line_count, CAST(SUM(quantity) AS DECIMAL(18,4)) AS total_shipped FROM r GROUP BY fo_id),
o AS (SELECT r.fo_id, string_agg(DISTINCT r.po_no, ', ' ORDER BY r.po_no) AS other_po_nos FROM r JOIN p USING (fo_id)
      WHERE r.po_no IS DISTINCT FROM p.po_no GROUP BY r.fo_id)
SELECT p.fo_id, p.line_id AS primary_line_id, p.po_no AS primary_po_no, p.need_by AS primary_need_by, a.line_count,
       o.other_po_nos, a.total_shipped
FROM p JOIN a USING (fo_id) LEFT JOIN o USING (fo_id)
