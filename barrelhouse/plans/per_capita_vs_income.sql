-- Litres per resident and income per head of every matched Iowa county.
WITH counties AS (
    SELECT replace(county, ' County', '') AS county, total_pop, income_per_cap
    FROM county_census WHERE state = 'Iowa'
), totals AS (
    SELECT county_name, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY county_name
)
SELECT c.county, c.total_pop, c.income_per_cap, t.volume_liters,
       CASE WHEN c.total_pop <> 0 THEN CAST(t.volume_liters AS DOUBLE) / c.total_pop END AS volume_per_capita
FROM totals t JOIN counties c ON t.county_name = c.county
ORDER BY volume_per_capita DESC NULLS LAST, c.county
