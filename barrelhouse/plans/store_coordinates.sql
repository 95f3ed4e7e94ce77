-- Distinct store coordinates from locations ending in "(lat, long)".
SELECT DISTINCT CAST(store_num AS INTEGER) AS store_id,
       CAST(regexp_extract(store_location, '\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z', 1) AS DECIMAL(9,6)) AS lat,
       CAST(regexp_extract(store_location, '\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z', 2) AS DECIMAL(9,6)) AS long
FROM liquor_invoices
WHERE regexp_matches(store_location, '\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z')
