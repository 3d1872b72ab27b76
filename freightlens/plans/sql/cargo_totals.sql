-- Cargo totals per client over in-scope tracker rows, with the client's SKU row count.
WITH m AS (
WITH t AS (SELECT *, split_part(service, '_', 1) AS mode,
             CASE WHEN json_valid(cargo) THEN json_extract(cargo, '$[0]') END AS c0,
             CASE WHEN json_valid(equipment_details) AND json_type(equipment_details) = 'OBJECT' THEN CAST(equipment_details AS JSON)
                  WHEN json_valid(equipment_details) THEN json_extract(equipment_details, '$[0]') END AS e0,
             CASE WHEN json_valid(co2) THEN co2 END AS co2j
           FROM tracker WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> '' AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT')
SELECT client_id, shipment_id, container_no, mode,
  CAST(CASE WHEN mode = 'AIR' THEN gross_weight ELSE COALESCE(container_weight, TRY_CAST(c0->>'$.gross_weight' AS DECIMAL(18,4)),
        TRY_CAST(e0->>'$.feed_weight' AS DECIMAL(18,4))) END AS DECIMAL(18,4)) AS weight,
  CAST(CASE WHEN mode = 'AIR' THEN gross_volume ELSE COALESCE(container_volume, TRY_CAST(c0->>'$.gross_volume' AS DECIMAL(18,4)),
        TRY_CAST(e0->>'$.feed_volume' AS DECIMAL(18,4))) END AS DECIMAL(18,4)) AS volume,
  CAST(CASE WHEN mode = 'AIR' THEN package_count ELSE COALESCE(container_packages, TRY_CAST(c0->>'$.package_count' AS INTEGER)) END AS INTEGER) AS packages,
  CAST(CASE WHEN mode = 'AIR' THEN chargeable_weight END AS DECIMAL(18,4)) AS chargeable,
  TRY_CAST(co2j->>'$.co2e' AS DOUBLE) AS co2e
FROM t
),
sku AS (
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
),
k AS (SELECT client_id, count(*) AS sku_rows FROM sku GROUP BY client_id)
SELECT m.client_id, count(*) AS rows, CAST(sum(weight) AS DECIMAL(18,4)) AS weight, CAST(sum(volume) AS DECIMAL(18,4)) AS volume,
       CAST(sum(chargeable) AS DECIMAL(18,4)) AS chargeable, CAST(sum(packages) AS BIGINT) AS packages,
       coalesce(any_value(k.sku_rows), 0) AS sku_rows
FROM m LEFT JOIN k ON k.client_id = m.client_id
GROUP BY m.client_id
