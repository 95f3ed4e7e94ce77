-- Amount, bottles and litres per vendor and sale year.
SELECT vendor_num, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
       CAST(sum(CAST(substr(sale, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS amount,
       CAST(sum(bottle_sold) AS BIGINT) AS bottles,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
FROM liquor_invoices GROUP BY 1, 2
