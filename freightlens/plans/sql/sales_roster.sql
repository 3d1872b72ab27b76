-- Normalised seller names numbered in ascending order.
WITH n AS (SELECT DISTINCT upper(replace(replace(trim(seller), '  ', ''), ' ', '_')) AS normalized FROM journal WHERE seller IS NOT NULL)
SELECT normalized, CAST(ROW_NUMBER() OVER (ORDER BY normalized) AS INTEGER) AS seller_no FROM n WHERE normalized <> ''
