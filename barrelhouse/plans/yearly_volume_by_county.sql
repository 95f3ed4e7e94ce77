-- Lines, litres and amount per county name and sale year.
SELECT county_name, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters,
       CAST(sum(CAST(substr(sale, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS amount
FROM liquor_invoices GROUP BY 1, 2
