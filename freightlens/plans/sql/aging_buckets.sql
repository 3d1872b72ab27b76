-- Aging by voucher date and by due date at 2025-12-31.
WITH r AS (SELECT record_id, DATE '2025-12-31' - voucher_date AS age, DATE '2025-12-31' - due AS pd
           FROM ledger_entries WHERE side = 'customer' AND type IN ('Customer', 'General journal') AND invoice IS NOT NULL)
SELECT record_id,
  CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60' WHEN age BETWEEN 61 AND 90 THEN '61-90'
       WHEN age BETWEEN 91 AND 120 THEN '91-120' WHEN age BETWEEN 121 AND 180 THEN '121-180' ELSE 'over 180' END AS age_bucket,
  CASE WHEN pd < 0 THEN 'Not reached' WHEN pd = 0 THEN '0-00' WHEN pd <= 30 THEN '1-30' WHEN pd <= 60 THEN '31-60'
       WHEN pd <= 90 THEN '61-90' WHEN pd <= 120 THEN '91-120' WHEN pd <= 180 THEN '121-180' WHEN pd <= 360 THEN '181-360'
       ELSE 'over 360' END AS due_bucket,
  CAST(CASE WHEN pd BETWEEN 0 AND 30 THEN pd ELSE 31 END AS INTEGER) AS tolerance_days
FROM r
