-- Fact rows whose key has no dimension row, and rows with a null key.
WITH store_dim AS (
SELECT DISTINCT CAST(store_num AS INTEGER) AS store_id, store_name, address, city, zip AS zip_code, county_name AS county
FROM liquor_invoices
),
item_dim AS (
SELECT DISTINCT CAST(item_num AS INTEGER) AS item_id, CAST(vendor_num AS INTEGER) AS brand_id, item_name,
       vendor_name AS brand_name, bottle_volume,
       CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2)) AS state_bottle_cost,
       CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS state_bottle_retail
FROM liquor_invoices
),
time_dim AS (
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS weekday
FROM (SELECT DISTINCT strptime(date, '%m/%d/%Y')::DATE AS d FROM liquor_invoices WHERE date IS NOT NULL)
),
temperature_dim AS (
SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
),
county_census_dim AS (
SELECT DISTINCT c.county, c.total_pop, c.men, c.women, c.hispanic, c.white, c.black, c.native, c.asian, c.pacific, c.voting_age_citizen, c.income, c.income_per_cap, c.poverty, c.child_poverty, c.unemployment, r.crime_rate_per_100000
FROM (SELECT left(county, greatest(length(county) - 7, 0)) AS county, total_pop, men, women, CAST(hispanic AS DECIMAL(4,1)) AS hispanic, CAST(white AS DECIMAL(4,1)) AS white, CAST(black AS DECIMAL(4,1)) AS black, CAST(native AS DECIMAL(4,1)) AS native, CAST(asian AS DECIMAL(4,1)) AS asian, CAST(pacific AS DECIMAL(4,1)) AS pacific, voting_age_citizen, income, income_per_cap, CAST(poverty AS DECIMAL(4,1)) AS poverty, CAST(child_poverty AS DECIMAL(4,1)) AS child_poverty, CAST(unemployment AS DECIMAL(4,1)) AS unemployment
      FROM county_census WHERE state = 'Iowa') c
JOIN (SELECT left(county_name, greatest(length(county_name) - 11, 0)) AS county,
             CAST(round(crime_rate_per_100000, 1) AS DECIMAL(7,1)) AS crime_rate_per_100000
      FROM county_crime WHERE county_name LIKE '%IA') r ON c.county = r.county
),
fact AS (
    SELECT strptime(date, '%m/%d/%Y')::DATE AS date, CAST(store_num AS INTEGER) AS store_id,
           CAST(vendor_num AS INTEGER) AS brand_id, CAST(item_num AS INTEGER) AS item_id, bottle_sold AS sold_count,
           CAST(round(volume_sold_ltr, 0) AS INTEGER) AS volume_sold, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS sales,
           county_name AS county, city
    FROM liquor_invoices
)
SELECT 'date' AS column_name, 'time_dim' AS dimension,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM time_dim WHERE date IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_rows FROM fact
UNION ALL SELECT 'store_id', 'store_dim', count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_dim WHERE store_id IS NOT NULL)), count(*) FILTER (WHERE store_id IS NULL) FROM fact
UNION ALL SELECT 'item_id', 'item_dim', count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_dim WHERE item_id IS NOT NULL)), count(*) FILTER (WHERE item_id IS NULL) FROM fact
UNION ALL SELECT 'county', 'county_census_dim', count(*) FILTER (WHERE county IS NOT NULL AND county NOT IN (SELECT county FROM county_census_dim WHERE county IS NOT NULL)), count(*) FILTER (WHERE county IS NULL) FROM fact
