-- Distinct store attribute combinations.
SELECT DISTINCT CAST(store_num AS INTEGER) AS store_id, store_name, address, city, zip AS zip_code, county_name AS county
FROM liquor_invoices
