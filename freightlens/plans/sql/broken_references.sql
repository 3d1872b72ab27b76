-- Values that refer to a row that the other table lacks.
SELECT 'cost_items.shipment_id' AS reference, value, count(*) AS rows FROM (SELECT shipment_id::VARCHAR AS value FROM cost_items)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT shipment_id::VARCHAR FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'tracker.shipment_id' AS reference, value, count(*) AS rows FROM (SELECT shipment_id::VARCHAR AS value FROM tracker)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT shipment_id::VARCHAR FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'date_changes.shipment_id' AS reference, value, count(*) AS rows FROM (SELECT shipment_id::VARCHAR AS value FROM date_changes)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT shipment_id::VARCHAR FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'customs_declarations.shipment_id' AS reference, value, count(*) AS rows FROM (SELECT shipment_id::VARCHAR AS value FROM customs_declarations)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT shipment_id::VARCHAR FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'po_links.line_id' AS reference, value, count(*) AS rows FROM (SELECT line_id::VARCHAR AS value FROM po_links)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT line_id::VARCHAR FROM po_lines) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'po_links.fo_id' AS reference, value, count(*) AS rows FROM (SELECT fo_id::VARCHAR AS value FROM po_links)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT fo_id::VARCHAR FROM freight_orders) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'freight_orders.job_no' AS reference, value, count(*) AS rows FROM (SELECT job_no AS value FROM freight_orders)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT job_no FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'journal.job_no' AS reference, value, count(*) AS rows FROM (SELECT job_no AS value FROM journal)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT job_no FROM shipments) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'shipments.invoice_serials' AS reference, value, count(*) AS rows FROM (SELECT value FROM (SELECT DISTINCT shipment_id, trim(unnest(string_split(split_part(invoice_serials, ' / ', 1), ', '))) AS value FROM shipments))
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT serial_no FROM invoices) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'ledger_entries.invoice' AS reference, value, count(*) AS rows FROM (SELECT invoice AS value FROM ledger_entries WHERE side = 'customer' AND NOT contains(invoice, '-CN-'))
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT serial_no FROM invoices) k(v) WHERE v IS NOT NULL) GROUP BY value
UNION ALL SELECT 'tracker.carrier' AS reference, value, count(*) AS rows FROM (SELECT carrier AS value FROM tracker)
WHERE value <> '' AND value NOT IN (SELECT * FROM (SELECT code FROM carriers) k(v) WHERE v IS NOT NULL) GROUP BY value
