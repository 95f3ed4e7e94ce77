-- Every invoice line with its parsed sale date, year, month and weekday, Sunday = 1.
SELECT *, strptime(date, '%m/%d/%Y')::DATE AS sale_date,
       CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
       CAST(month(strptime(date, '%m/%d/%Y')) AS INTEGER) AS month,
       CAST(dayofweek(strptime(date, '%m/%d/%Y')) + 1 AS INTEGER) AS dayofweek
FROM liquor_invoices
