-- Ordered minus shipped per line, in order and inner units.
WITH links AS (SELECT DISTINCT * FROM po_links),
agg AS (SELECT line_id, SUM(quantity) AS shipped, COUNT(DISTINCT fo_id) AS links FROM links GROUP BY line_id),
f AS (SELECT l.line_id, l.qty_ordered, COALESCE(a.shipped, 0) AS shipped, COALESCE(a.links, 0) AS links,
             CASE l.uom WHEN 'CASE OF 6' THEN 6 WHEN 'CASE OF 11' THEN 11 WHEN 'CASE OF 12' THEN 12
                        WHEN 'CASE OF 24' THEN 24 WHEN 'CASE OF 32' THEN 32 ELSE 1 END AS factor
      FROM po_lines l LEFT JOIN agg a USING (line_id))
SELECT line_id, qty_ordered, CAST(shipped AS DECIMAL(18,4)) AS shipped,
       CAST(qty_ordered - shipped AS DECIMAL(18,4)) AS balance, CAST(factor AS INTEGER) AS factor,
       CAST(qty_ordered * factor AS DECIMAL(18,4)) AS inner_ordered,
       CAST(shipped * factor AS DECIMAL(18,4)) AS inner_shipped,
       CAST((qty_ordered - shipped) * factor AS DECIMAL(18,4)) AS inner_balance, CAST(links AS BIGINT) AS links
FROM f
