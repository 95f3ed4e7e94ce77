-- One row per store with the attributes of its most recently sold version.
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
