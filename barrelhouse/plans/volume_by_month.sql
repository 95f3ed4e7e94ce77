-- Litres by calendar month, all years pooled.
SELECT CAST(month(strptime(date, '%m/%d/%Y')) AS INTEGER) AS month,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
FROM liquor_invoices GROUP BY 1 ORDER BY 1
