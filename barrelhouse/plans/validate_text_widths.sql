-- Longest value and over-width rows of each declared raw text column.
SELECT 'liquor_invoices' AS table_name, 'invoice_num' AS column_name, 30 AS declared_width, CAST(max(length(invoice_num)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(invoice_num) > 30) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'store_name' AS column_name, 100 AS declared_width, CAST(max(length(store_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(store_name) > 100) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'address' AS column_name, 200 AS declared_width, CAST(max(length(address)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(address) > 200) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'city' AS column_name, 25 AS declared_width, CAST(max(length(city)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(city) > 25) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'zip' AS column_name, 10 AS declared_width, CAST(max(length(zip)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(zip) > 10) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'store_location' AS column_name, 200 AS declared_width, CAST(max(length(store_location)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(store_location) > 200) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'county_name' AS column_name, 25 AS declared_width, CAST(max(length(county_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(county_name) > 25) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'category_name' AS column_name, 100 AS declared_width, CAST(max(length(category_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(category_name) > 100) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'vendor_name' AS column_name, 50 AS declared_width, CAST(max(length(vendor_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(vendor_name) > 50) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'item_name' AS column_name, 100 AS declared_width, CAST(max(length(item_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(item_name) > 100) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'state_bottle_cost' AS column_name, 10 AS declared_width, CAST(max(length(state_bottle_cost)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(state_bottle_cost) > 10) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'state_bottle_retail' AS column_name, 10 AS declared_width, CAST(max(length(state_bottle_retail)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(state_bottle_retail) > 10) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'liquor_invoices' AS table_name, 'sale' AS column_name, 12 AS declared_width, CAST(max(length(sale)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(sale) > 12) AS BIGINT) AS over_width_rows FROM liquor_invoices UNION ALL
SELECT 'temperature_readings' AS table_name, 'region' AS column_name, 20 AS declared_width, CAST(max(length(region)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(region) > 20) AS BIGINT) AS over_width_rows FROM temperature_readings UNION ALL
SELECT 'temperature_readings' AS table_name, 'country' AS column_name, 50 AS declared_width, CAST(max(length(country)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(country) > 50) AS BIGINT) AS over_width_rows FROM temperature_readings UNION ALL
SELECT 'temperature_readings' AS table_name, 'state' AS column_name, 20 AS declared_width, CAST(max(length(state)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(state) > 20) AS BIGINT) AS over_width_rows FROM temperature_readings UNION ALL
SELECT 'temperature_readings' AS table_name, 'city' AS column_name, 30 AS declared_width, CAST(max(length(city)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(city) > 30) AS BIGINT) AS over_width_rows FROM temperature_readings UNION ALL
SELECT 'county_census' AS table_name, 'state' AS column_name, 30 AS declared_width, CAST(max(length(state)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(state) > 30) AS BIGINT) AS over_width_rows FROM county_census UNION ALL
SELECT 'county_census' AS table_name, 'county' AS column_name, 80 AS declared_width, CAST(max(length(county)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(county) > 80) AS BIGINT) AS over_width_rows FROM county_census UNION ALL
SELECT 'county_crime' AS table_name, 'county_name' AS column_name, 50 AS declared_width, CAST(max(length(county_name)) AS INTEGER) AS max_length, CAST(count(*) FILTER (WHERE length(county_name) > 50) AS BIGINT) AS over_width_rows FROM county_crime
