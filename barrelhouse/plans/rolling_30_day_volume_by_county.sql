-- Litres per county over the 30 days ending on each sale day.
WITH daily AS (
    SELECT county_name, strptime(date, '%m/%d/%Y')::DATE AS date, sum(volume_sold_ltr) AS v
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY 1, 2
)
SELECT county_name, date,
       CAST(sum(v) OVER (PARTITION BY county_name ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS volume_liters_30d
FROM daily
