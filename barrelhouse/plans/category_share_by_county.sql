-- Each category's share of litres within its county.
WITH totals AS (
    SELECT county_name, category_name, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices GROUP BY 1, 2
)
SELECT county_name, category_name, volume_liters,
       CASE WHEN sum(volume_liters) OVER (PARTITION BY county_name) <> 0
            THEN CAST(volume_liters AS DOUBLE) / CAST(sum(volume_liters) OVER (PARTITION BY county_name) AS DOUBLE) END AS share
FROM totals
