-- Rows minus distinct rows of each raw table.
SELECT 'liquor_invoices' AS table_name, CAST((SELECT count(*) FROM liquor_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM liquor_invoices)) AS BIGINT) AS duplicate_rows UNION ALL
SELECT 'temperature_readings' AS table_name, CAST((SELECT count(*) FROM temperature_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM temperature_readings)) AS BIGINT) AS duplicate_rows UNION ALL
SELECT 'county_census' AS table_name, CAST((SELECT count(*) FROM county_census) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_census)) AS BIGINT) AS duplicate_rows UNION ALL
SELECT 'county_crime' AS table_name, CAST((SELECT count(*) FROM county_crime) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_crime)) AS BIGINT) AS duplicate_rows
