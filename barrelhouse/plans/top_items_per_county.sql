-- The five items with the most litres in each named county.
WITH totals AS (
    SELECT county_name, item_num, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices WHERE county_name IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY county_name ORDER BY volume_liters DESC, item_num) AS rank FROM totals
)
SELECT county_name, CAST(rank AS INTEGER) AS rank, item_num, volume_liters FROM ranked WHERE rank <= 5
