-- Row count and non-empty flag of each raw table.
SELECT 'liquor_invoices' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM liquor_invoices UNION ALL
SELECT 'temperature_readings' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM temperature_readings UNION ALL
SELECT 'county_census' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM county_census UNION ALL
SELECT 'county_crime' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM county_crime
