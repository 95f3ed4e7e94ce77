-- Fact rows per sale year and month.
SELECT CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year, CAST(month(strptime(date, '%m/%d/%Y')) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS row_count
FROM liquor_invoices GROUP BY 1, 2
