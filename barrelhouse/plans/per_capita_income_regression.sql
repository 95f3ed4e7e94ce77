-- Least-squares line of litres per resident on income per head across Iowa counties.
WITH counties AS (
    SELECT replace(county, ' County', '') AS county, total_pop, income_per_cap
    FROM county_census WHERE state = 'Iowa'
), totals AS (
    SELECT county_name, sum(volume_sold_ltr) AS v FROM liquor_invoices
    WHERE county_name IS NOT NULL GROUP BY county_name
), pts AS (
    SELECT CAST(c.income_per_cap AS DOUBLE) AS x,
           CASE WHEN c.total_pop <> 0 THEN CAST(CAST(t.v AS DECIMAL(22,2)) AS DOUBLE) / c.total_pop END AS y
    FROM totals t JOIN counties c ON t.county_name = c.county
)
SELECT CAST(count(*) AS BIGINT) AS counties,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) * corr(x, y) END AS r2
FROM pts WHERE x IS NOT NULL AND y IS NOT NULL
