-- Per category, Pearson correlation of litres per resident with each county factor.
WITH census AS (
    SELECT left(county, greatest(length(county) - 7, 0)) AS county, total_pop, income, poverty, unemployment
    FROM county_census WHERE state = 'Iowa'
), crime AS (
    SELECT left(county_name, greatest(length(county_name) - 11, 0)) AS county,
           CAST(round(crime_rate_per_100000, 1) AS DECIMAL(7,1)) AS crime_rate_per_100000
    FROM county_crime WHERE county_name LIKE '%IA'
), dim AS (
    SELECT DISTINCT c.county, c.total_pop, CAST(c.poverty AS DECIMAL(4,1)) AS poverty, c.income,
           CAST(c.unemployment AS DECIMAL(4,1)) AS unemployment, r.crime_rate_per_100000
    FROM census c JOIN crime r ON c.county = r.county WHERE c.total_pop <> 0
), sold AS (
    SELECT l.category_name, d.county, sum(l.volume_sold_ltr) AS v
    FROM liquor_invoices l JOIN dim d ON l.county_name = d.county GROUP BY 1, 2
), cats AS (SELECT DISTINCT category_name FROM sold),
grid AS (
    SELECT c.category_name, d.*, CAST(coalesce(s.v, 0) AS DOUBLE) / d.total_pop AS y
    FROM cats c CROSS JOIN dim d
    LEFT JOIN sold s ON s.county = d.county AND s.category_name IS NOT DISTINCT FROM c.category_name
), long AS (
    SELECT category_name, 'total_pop' AS factor, CAST(total_pop AS DOUBLE) AS f, y FROM grid
    UNION ALL SELECT category_name, 'poverty', CAST(poverty AS DOUBLE), y FROM grid
    UNION ALL SELECT category_name, 'income', CAST(income AS DOUBLE), y FROM grid
    UNION ALL SELECT category_name, 'unemployment', CAST(unemployment AS DOUBLE), y FROM grid
    UNION ALL SELECT category_name, 'crime_rate_per_100000', CAST(crime_rate_per_100000 AS DOUBLE), y FROM grid
)
SELECT category_name, factor,
       CASE WHEN count(*) >= 2 AND min(f) < max(f) AND min(y) < max(y) THEN corr(f, y) END AS correlation,
       CAST(count(*) AS BIGINT) AS counties
FROM long WHERE f IS NOT NULL GROUP BY 1, 2
