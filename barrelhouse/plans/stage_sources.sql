-- Row counts of the four staging tables.
SELECT 'staging_census' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM county_census
UNION ALL SELECT 'staging_crime' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM county_crime
UNION ALL SELECT 'staging_temperature' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM temperature_readings
UNION ALL SELECT 'staging_liquor_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM liquor_invoices
