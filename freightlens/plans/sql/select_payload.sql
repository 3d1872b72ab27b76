-- The shipment document of the ordering company's office per (line, order) pair.
WITH p AS (SELECT DISTINCT line_id, fo_id FROM po_links),
o AS (SELECT line_id, (['DXB','AUH','RUH','JED','DMM','BOM','SHA','RTM','HAM','MCT','KWI','DOH'])[
             CAST(((company_id - 3001) % 12 + 12) % 12 AS INTEGER) + 1] AS co FROM po_lines)
SELECT p.line_id, p.fo_id,
       CASE WHEN o.co = f.office THEN 'local' WHEN o.co = f.remote_office THEN 'remote' END AS source,
       CASE WHEN o.co = f.office THEN f.payload WHEN o.co = f.remote_office THEN f.remote_payload END AS payload
FROM p JOIN freight_orders f USING (fo_id) LEFT JOIN o USING (line_id)
