-- Line numbers and hashed row ids of shipped and master rows.
WITH n AS (SELECT line_id, po_no, CAST(ROW_NUMBER() OVER (PARTITION BY po_no ORDER BY line_id) AS INTEGER) AS line_no
           FROM po_lines),
r AS (SELECT DISTINCT k.line_id, k.fo_id, n.po_no, n.line_no, 'shipped' AS block FROM po_links k JOIN n USING (line_id)
      UNION ALL SELECT line_id, NULL, po_no, line_no, 'master' FROM n)
SELECT line_id, CAST(fo_id AS BIGINT) AS fo_id, po_no, line_no, block,
       sha256(concat_ws(chr(31), COALESCE(po_no, ''), CAST(line_id AS VARCHAR), block,
                        COALESCE(CAST(fo_id AS VARCHAR), ''))) AS row_id
FROM r
