-- Top ten values by litres for county, city, category and vendor (DuckDB dialect).
WITH long AS (
    SELECT 'county_name' AS dimension, county_name AS value, volume_sold_ltr FROM liquor_invoices
    UNION ALL SELECT 'city', city, volume_sold_ltr FROM liquor_invoices
    UNION ALL SELECT 'category_name', category_name, volume_sold_ltr FROM liquor_invoices
    UNION ALL SELECT 'vendor_name', vendor_name, volume_sold_ltr FROM liquor_invoices
), totals AS (
    SELECT dimension, value, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM long GROUP BY dimension, value
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY volume_liters DESC, value ASC NULLS FIRST) AS rank
    FROM totals
)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, volume_liters FROM ranked WHERE rank <= 10
