-- One fact per invoice line with a gap-free key in fact-column order.
WITH f AS (
    SELECT strptime(date, '%m/%d/%Y')::DATE AS date, CAST(store_num AS INTEGER) AS store_id,
           CAST(vendor_num AS INTEGER) AS brand_id, CAST(item_num AS INTEGER) AS item_id, bottle_sold AS sold_count,
           CAST(round(volume_sold_ltr, 0) AS INTEGER) AS volume_sold, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS sales,
           county_name AS county, city
    FROM liquor_invoices
)
SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, store_id NULLS FIRST, brand_id NULLS FIRST, item_id NULLS FIRST, sold_count NULLS FIRST, volume_sold NULLS FIRST, sales NULLS FIRST, county NULLS FIRST, city NULLS FIRST) - 1 AS BIGINT) AS sales_id,
       date, store_id, brand_id, item_id, sold_count, volume_sold, sales, county, city
FROM f
