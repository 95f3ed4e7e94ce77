-- Each category's share of litres within $5,000 bands of county income per head.
WITH counties AS (
    SELECT replace(county, ' County', '') AS county, income_per_cap
    FROM county_census WHERE state = 'Iowa' AND income_per_cap IS NOT NULL
), totals AS (
    SELECT county_name, category_name, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY 1, 2
), mix AS (
    SELECT CAST(floor(c.income_per_cap / 5000) * 5000 AS INTEGER) AS income_band, t.category_name,
           CAST(sum(t.volume_liters) AS DECIMAL(32,2)) AS volume_liters
    FROM totals t JOIN counties c ON t.county_name = c.county GROUP BY 1, 2
)
SELECT income_band, category_name, volume_liters,
       CASE WHEN sum(volume_liters) OVER (PARTITION BY income_band) <> 0
            THEN CAST(volume_liters AS DOUBLE) / CAST(sum(volume_liters) OVER (PARTITION BY income_band) AS DOUBLE) END AS share
FROM mix
