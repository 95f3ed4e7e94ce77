-- Every fact widened with store, item, calendar, temperature and county attributes.
WITH fact AS (
SELECT * FROM (
WITH f AS (
    SELECT strptime(date, '%m/%d/%Y')::DATE AS date, CAST(store_num AS INTEGER) AS store_id,
           CAST(vendor_num AS INTEGER) AS brand_id, CAST(item_num AS INTEGER) AS item_id, bottle_sold AS sold_count,
           CAST(round(volume_sold_ltr, 0) AS INTEGER) AS volume_sold, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS sales,
           county_name AS county, city
    FROM liquor_invoices
)
SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, store_id NULLS FIRST, brand_id NULLS FIRST, item_id NULLS FIRST, sold_count NULLS FIRST, volume_sold NULLS FIRST, sales NULLS FIRST, county NULLS FIRST, city NULLS FIRST) - 1 AS BIGINT) AS sales_id,
       date, store_id, brand_id, item_id, sold_count, volume_sold, sales, county, city
FROM f
)
),
stores AS (
SELECT * FROM (
WITH v AS (
    SELECT store_num, store_name, address, city, zip, county_name,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices GROUP BY 1, 2, 3, 4, 5, 6
), r AS (
    SELECT *, row_number() OVER (PARTITION BY store_num ORDER BY last_sale_date DESC,
        store_name ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST,
        zip ASC NULLS LAST, county_name ASC NULLS LAST) AS rn FROM v
)
SELECT CAST(store_num AS INTEGER) AS store_id, store_name, address, city, zip AS zip_code,
       county_name AS county, last_sale_date
FROM r WHERE rn = 1
)
),
items AS (
SELECT * FROM (
WITH v AS (
    SELECT item_num, vendor_num, item_name, vendor_name, bottle_volume,
           CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2)) AS state_bottle_cost,
           CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS state_bottle_retail,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices GROUP BY 1, 2, 3, 4, 5, 6, 7
), r AS (
    SELECT *, row_number() OVER (PARTITION BY item_num ORDER BY last_sale_date DESC,
        vendor_num ASC NULLS LAST, item_name ASC NULLS LAST, vendor_name ASC NULLS LAST,
        bottle_volume ASC NULLS LAST, state_bottle_cost ASC NULLS LAST,
        state_bottle_retail ASC NULLS LAST) AS rn FROM v
)
SELECT CAST(item_num AS INTEGER) AS item_id, CAST(vendor_num AS INTEGER) AS brand_id, item_name,
       vendor_name AS brand_name, bottle_volume, state_bottle_cost, state_bottle_retail, last_sale_date
FROM r WHERE rn = 1
)
),
times AS (
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS weekday
FROM (SELECT DISTINCT strptime(date, '%m/%d/%Y')::DATE AS d FROM liquor_invoices WHERE date IS NOT NULL)
),
temps AS (
SELECT date, city, CASE WHEN count(*) = 1 THEN min(temperature) END AS temperature FROM (
SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
) GROUP BY date, city
),
counties_all AS (
SELECT DISTINCT c.county, c.total_pop, c.men, c.women, c.hispanic, c.white, c.black, c.native, c.asian, c.pacific, c.voting_age_citizen, c.income, c.income_per_cap, c.poverty, c.child_poverty, c.unemployment, r.crime_rate_per_100000
FROM (SELECT left(county, greatest(length(county) - 7, 0)) AS county, total_pop, men, women, CAST(hispanic AS DECIMAL(4,1)) AS hispanic, CAST(white AS DECIMAL(4,1)) AS white, CAST(black AS DECIMAL(4,1)) AS black, CAST(native AS DECIMAL(4,1)) AS native, CAST(asian AS DECIMAL(4,1)) AS asian, CAST(pacific AS DECIMAL(4,1)) AS pacific, voting_age_citizen, income, income_per_cap, CAST(poverty AS DECIMAL(4,1)) AS poverty, CAST(child_poverty AS DECIMAL(4,1)) AS child_poverty, CAST(unemployment AS DECIMAL(4,1)) AS unemployment
      FROM county_census WHERE state = 'Iowa') c
JOIN (SELECT left(county_name, greatest(length(county_name) - 11, 0)) AS county,
             CAST(round(crime_rate_per_100000, 1) AS DECIMAL(7,1)) AS crime_rate_per_100000
      FROM county_crime WHERE county_name LIKE '%IA') r ON c.county = r.county
),
counties AS (
SELECT * FROM counties_all WHERE county IN (SELECT county FROM counties_all GROUP BY county HAVING count(*) = 1)
)
SELECT f.sales_id, f.date, f.store_id, f.brand_id, f.item_id, f.sold_count, f.volume_sold, f.sales, f.county, f.city,
       s.store_name, s.address, s.zip_code, i.item_name, i.brand_name, i.bottle_volume,
       i.state_bottle_cost, i.state_bottle_retail, t.year, t.month, t.day, t.weekday, w.temperature,
       c.total_pop, c.men, c.women, c.hispanic, c.white, c.black, c.native, c.asian, c.pacific, c.voting_age_citizen, c.income, c.income_per_cap, c.poverty, c.child_poverty, c.unemployment, c.crime_rate_per_100000
FROM fact f
LEFT JOIN stores s ON f.store_id = s.store_id
LEFT JOIN items i ON f.item_id = i.item_id
LEFT JOIN times t ON f.date = t.date
LEFT JOIN temps w ON f.date = w.date AND f.city = w.city
LEFT JOIN counties c ON f.county = c.county
