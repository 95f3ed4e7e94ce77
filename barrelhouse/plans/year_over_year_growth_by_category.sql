-- Yearly litres per category with the prior year and the growth against it.
WITH y AS (
    SELECT category_name, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
           CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices GROUP BY 1, 2
)
SELECT a.category_name, a.year, a.volume_liters, p.volume_liters AS prior_volume_liters,
       CASE WHEN p.volume_liters <> 0 THEN CAST(a.volume_liters AS DOUBLE) / CAST(p.volume_liters AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y p ON a.category_name IS NOT DISTINCT FROM p.category_name AND p.year = a.year - 1
