-- Open PO lines: line number within the PO, shipped quantity (distinct link rows), balance and status.
WITH links AS (SELECT DISTINCT * FROM po_links),
shipped AS (SELECT line_id, SUM(quantity) AS qty FROM links GROUP BY line_id)
SELECT l.line_id, l.po_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY l.po_no ORDER BY l.line_id) AS INTEGER) AS line_no,
       l.qty_ordered,
       CAST(COALESCE(s.qty, 0) AS DECIMAL(18,4)) AS qty_shipped,
       CAST(l.qty_ordered - COALESCE(s.qty, 0) AS DECIMAL(18,4)) AS balance,
       CASE WHEN l.qty_ordered - COALESCE(s.qty, 0) = 0 THEN 'Completed'
            WHEN l.qty_ordered - COALESCE(s.qty, 0) > 0 AND upper(l.status) <> 'CANCELLED' AND l.need_by <= DATE '2025-12-31' THEN 'Due'
            WHEN l.qty_ordered - COALESCE(s.qty, 0) > 0 AND upper(l.status) <> 'CANCELLED' AND l.need_by > DATE '2025-12-31'
                 AND l.need_by <= DATE '2025-12-31' + INTERVAL 90 DAY THEN 'Pending'
            WHEN l.qty_ordered - COALESCE(s.qty, 0) > 0 AND upper(l.status) <> 'CANCELLED'
                 AND l.need_by > DATE '2025-12-31' + INTERVAL 90 DAY THEN 'Not Due'
            WHEN upper(l.status) = 'CANCELLED' THEN 'Cancelled' END AS line_status
FROM po_lines l LEFT JOIN shipped s USING (line_id)
