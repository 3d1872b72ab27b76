-- Inner-unit quantity from the exact case-size text.
SELECT line_id, uom,
       CAST(CASE uom WHEN 'CASE OF 6' THEN 6 WHEN 'CASE OF 11' THEN 11 WHEN 'CASE OF 12' THEN 12
                     WHEN 'CASE OF 24' THEN 24 WHEN 'CASE OF 32' THEN 32 ELSE 1 END AS INTEGER) AS factor,
       CAST(qty_ordered * CASE uom WHEN 'CASE OF 6' THEN 6 WHEN 'CASE OF 11' THEN 11 WHEN 'CASE OF 12' THEN 12
                     WHEN 'CASE OF 24' THEN 24 WHEN 'CASE OF 32' THEN 32 ELSE 1 END AS DECIMAL(18,4)) AS inner_qty
FROM po_lines
