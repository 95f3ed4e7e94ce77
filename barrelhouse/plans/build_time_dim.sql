-- Sale dates that occur, with parts and weekday (Sunday = 0).
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS weekday
FROM (SELECT DISTINCT strptime(date, '%m/%d/%Y')::DATE AS d FROM liquor_invoices WHERE date IS NOT NULL)
