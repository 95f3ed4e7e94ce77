-- Litres per resident per matched Iowa county and sale year.
WITH counties AS (
    SELECT replace(county, ' County', '') AS county, total_pop
    FROM county_census WHERE state = 'Iowa'
), totals AS (
    SELECT county_name, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
           CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY 1, 2
)
SELECT c.county, t.year, t.volume_liters,
       CASE WHEN c.total_pop <> 0 THEN CAST(t.volume_liters AS DOUBLE) / c.total_pop END AS volume_per_capita
FROM totals t JOIN counties c ON t.county_name = c.county
