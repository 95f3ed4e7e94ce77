-- Lines and litres by day of week, Sunday = 1.
SELECT CAST(dayofweek(strptime(date, '%m/%d/%Y')) + 1 AS INTEGER) AS dayofweek,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
FROM liquor_invoices GROUP BY 1
