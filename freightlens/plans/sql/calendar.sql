-- Days from 2022-01-01 to the latest feed-first ETA, with Thursday weeks clamped to the year.
WITH d AS (
  SELECT CAST(g AS DATE) AS date
  FROM generate_series(TIMESTAMP '2022-01-01',
                       CAST(greatest((SELECT max(coalesce(eta_feed, eta)) FROM tracker), DATE '2022-01-01') AS TIMESTAMP),
                       INTERVAL 1 DAY) AS t(g)),
w AS (
  SELECT date, year(date) AS year, month(date) AS month,
         upper(strftime(date, '%b-%Y')) AS month_label, year(date) * 100 + month(date) AS month_key,
         CAST(date - CAST(((isodow(date) - 1) - 3 + 7) % 7 AS INTEGER) AS DATE) AS ws,
         make_date(year(date), 1, 1) AS y0, make_date(year(date), 12, 31) AS y1
  FROM d)
SELECT date, year, month, month_label, month_key,
       greatest(ws, y0) AS week_start, least(CAST(ws + 6 AS DATE), y1) AS week_end,
       CAST(floor((dayofyear(date) - 1 + (isodow(y0) - 1)) / 7) + 1 AS INTEGER) AS monday_week,
       dense_rank() OVER (PARTITION BY year ORDER BY greatest(ws, y0)) AS week_no,
       year * 100 + dense_rank() OVER (PARTITION BY year ORDER BY greatest(ws, y0)) AS week_key
FROM w
