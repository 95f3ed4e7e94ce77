-- Stores ranked by litres within each county spelling.
WITH totals AS (
    SELECT county_name, store_num, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY 1, 2
)
SELECT county_name, store_num, volume_liters,
       CAST(row_number() OVER (PARTITION BY county_name ORDER BY volume_liters DESC, store_num) AS INTEGER) AS rank
FROM totals
