-- Shipments carrying each invoice serial.
WITH s AS (SELECT shipment_id, job_no, client, sales_user, account_manager,
             trim(unnest(string_split(CASE WHEN contains(invoice_serials, ' / ')
                   THEN split_part(invoice_serials, ' / ', 1) ELSE invoice_serials END, ', '))) AS invoice
           FROM shipments)
SELECT invoice, COUNT(DISTINCT shipment_id) AS shipments, string_agg(DISTINCT job_no, ', ' ORDER BY job_no) AS jobs,
       MAX(client) AS max_client, MAX(sales_user) AS max_sales_user, MAX(account_manager) AS max_account_manager
FROM s WHERE invoice <> '' GROUP BY invoice
