-- Invoices billing each shipment's main and ancillary charges.
WITH i AS (SELECT shipment_id,
        upper(trim(charge)) IN ('STORAGE', 'INSURANCE') AS anc,
        CASE WHEN regexp_full_match(regexp_replace(trim(split_part(invoice_ids, ',', 1)), '\.0$', ''), '-?[0-9]+')
             THEN TRY_CAST(regexp_replace(trim(split_part(invoice_ids, ',', 1)), '\.0$', '') AS BIGINT) END AS invoice_id
      FROM cost_items),
m AS (SELECT i.shipment_id, i.anc, v.serial_no FROM i LEFT JOIN invoices v
      ON v.invoice_id = i.invoice_id AND NOT COALESCE(v.voided, false)),
a AS (SELECT shipment_id,
        string_agg(DISTINCT serial_no, ', ' ORDER BY serial_no) FILTER (WHERE NOT anc) AS main_invoices,
        string_agg(serial_no, ', ' ORDER BY serial_no) FILTER (WHERE anc) AS ancillary_invoices
      FROM m GROUP BY shipment_id)
SELECT shipment_id, main_invoices, ancillary_invoices, main_invoices IS NOT NULL AS billed FROM a
