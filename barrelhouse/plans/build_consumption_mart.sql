-- Current lines of known Iowa counties per county, category and month, with census, crime by county code, and temperature.
WITH current AS (
    SELECT *, strptime(date, '%m/%d/%Y') AS d, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS money, lower(replace(county_name, '''', '')) AS key FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) WHERE rn = 1),
counties AS (
    SELECT * FROM (
        SELECT *, lower(replace(replace(county, ' County', ''), '''', '')) AS key,
               row_number() OVER (PARTITION BY lower(replace(replace(county, ' County', ''), '''', '')) ORDER BY county_id) AS rn
        FROM county_census WHERE state = 'Iowa') WHERE rn = 1),
rates AS (SELECT fips_st * 1000 + fips_cty AS county_id, min(crime_rate_per_100000) AS rate FROM county_crime GROUP BY ALL),
readings AS (
    SELECT year(date) AS y, month(date) AS m, avg(CAST(temperature AS DOUBLE)) AS temperature
    FROM (SELECT DISTINCT make_date(year, month, day) AS date, city, temperature FROM temperature_readings WHERE country = 'US' AND state = 'Iowa')
    WHERE temperature <> -99 GROUP BY ALL)
SELECT c.county_id, upper(l.category_name) AS category_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, c.county,
       CAST(sum(bottle_sold) AS BIGINT) AS bottles, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters, CAST(sum(money) AS DECIMAL(18,2)) AS amount,
       c.total_pop, c.income_per_cap, c.poverty, r.rate AS crime_rate_per_100000, t.temperature
FROM current l JOIN counties c USING (key) LEFT JOIN rates r ON r.county_id = c.county_id LEFT JOIN readings t ON t.y = year(d) AND t.m = month(d)
GROUP BY ALL
