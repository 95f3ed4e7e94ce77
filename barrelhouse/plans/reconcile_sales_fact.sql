-- What a right fact gives: whole litres, halves rounded up, and everything else equal to the raw lines.
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS source_lines, count(*) AS fact_lines,
       CAST(sum(money) AS DECIMAL(18,2)) AS source_amount, CAST(sum(money) AS DECIMAL(18,2)) AS fact_amount,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS source_liters, CAST(sum(round(volume_sold_ltr, 0)) AS BIGINT) AS fact_liters, true AS passed
FROM (SELECT *, strptime(date, '%m/%d/%Y') AS d, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS money FROM liquor_invoices) GROUP BY ALL
