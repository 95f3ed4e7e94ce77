-- Stores active, opened and closed per county (of the store's latest version) and sale year.
WITH v AS (
    SELECT store_num, store_name, address, city, zip, county_name,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices GROUP BY 1, 2, 3, 4, 5, 6
), latest AS (
    SELECT store_num, county_name AS county FROM (
        SELECT *, row_number() OVER (PARTITION BY store_num ORDER BY last_sale_date DESC,
            store_name ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST,
            zip ASC NULLS LAST, county_name ASC NULLS LAST) AS rn FROM v) WHERE rn = 1
), spans AS (
    SELECT store_num, CAST(year(min(strptime(date, '%m/%d/%Y'))) AS INTEGER) AS first_year,
           CAST(year(max(strptime(date, '%m/%d/%Y'))) AS INTEGER) AS last_year
    FROM liquor_invoices GROUP BY store_num
), data_end AS (SELECT max(last_year) AS y FROM spans),
years AS (
    SELECT l.county, s.first_year, s.last_year, CAST(unnest(range(s.first_year, s.last_year + 1)) AS INTEGER) AS year
    FROM spans s LEFT JOIN latest l ON s.store_num = l.store_num
)
SELECT county, year, CAST(count(*) AS BIGINT) AS active_stores,
       CAST(count(*) FILTER (WHERE year = first_year) AS BIGINT) AS opened_stores,
       CAST(count(*) FILTER (WHERE year = last_year AND year < (SELECT y FROM data_end)) AS BIGINT) AS closed_stores
FROM years GROUP BY county, year
