-- Packing-list items of the latest in-scope tracker row per job, client and container, with a hashed row id.
WITH s AS (
  SELECT * FROM tracker
  WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL
    AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> ''
    AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT'),
latest AS (
  SELECT job_no, client_id, container_no, packing_lists FROM (
    SELECT *, row_number() OVER (PARTITION BY job_no, client_id, container_no
                                 ORDER BY updated_at DESC NULLS LAST, packing_lists ASC NULLS LAST) AS rn FROM s)
  WHERE rn = 1),
pl AS (SELECT job_no, client_id, container_no,
         CASE WHEN json_valid(packing_lists) AND json_type(packing_lists::JSON) = 'ARRAY'
              THEN from_json(packing_lists::JSON, '[{"serial_number":"VARCHAR","packing_list":[{"sku":"VARCHAR","quantity":"INTEGER","po_number":"VARCHAR","description":"VARCHAR","invoice_number":"VARCHAR"}]}]')
              WHEN json_valid(packing_lists) AND json_type(packing_lists::JSON) = 'OBJECT'
              THEN [from_json(packing_lists::JSON, '{"serial_number":"VARCHAR","packing_list":[{"sku":"VARCHAR","quantity":"INTEGER","po_number":"VARCHAR","description":"VARCHAR","invoice_number":"VARCHAR"}]}')]
         END AS lists FROM latest),
l AS (SELECT job_no, client_id, container_no, lp - 1 AS list_pos, lists[lp] AS x
      FROM (SELECT *, unnest(range(1, len(lists) + 1)) AS lp FROM pl WHERE len(lists) > 0)),
i AS (SELECT job_no, client_id, container_no, list_pos, x.serial_number AS serial_number, ip - 1 AS item_pos,
             x.packing_list[ip] AS it
      FROM (SELECT *, unnest(range(1, len(x.packing_list) + 1)) AS ip FROM l WHERE len(x.packing_list) > 0))
SELECT job_no, client_id, container_no, CAST(list_pos AS INTEGER) AS list_pos, CAST(item_pos AS INTEGER) AS item_pos,
       serial_number, it.sku AS sku, it.po_number AS po_number, it.description AS description,
       it.invoice_number AS invoice_number, it.quantity AS quantity,
       sha256(concat_ws(chr(31), coalesce(job_no, ''), coalesce(CAST(client_id AS VARCHAR), ''), coalesce(container_no, ''),
                        CAST(list_pos AS VARCHAR), CAST(item_pos AS VARCHAR), CAST(container_no IS NULL AS VARCHAR))) AS row_id
FROM i
