-- Current lines with gaps filled from the same store or item, and one spelling per county, category and vendor.
WITH counties AS (
    SELECT lower(replace(replace(county, ' County', ''), '''', '')) AS key, min(county_id) AS own FROM county_census WHERE state = 'Iowa' GROUP BY ALL),
current AS (
    SELECT l.* REPLACE (upper(category_name) AS category_name), CAST(strptime(date, '%m/%d/%Y') AS DATE) AS d, own
    FROM (SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) l
    LEFT JOIN counties ON key = lower(replace(county_name, '''', '')) WHERE rn = 1),
stores AS (
    SELECT store_num, own AS store_county FROM (SELECT store_num, own, count(*) AS n FROM current WHERE own IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY store_num ORDER BY n DESC, own) = 1),
item_categories AS (
    SELECT item_num, category AS item_category FROM (SELECT item_num, category, count(*) AS n FROM current WHERE category IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY item_num ORDER BY n DESC, category) = 1),
item_vendors AS (
    SELECT item_num, vendor_num AS item_vendor FROM (SELECT item_num, vendor_num, count(*) AS n FROM current WHERE vendor_num IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY item_num ORDER BY n DESC, vendor_num) = 1),
categories AS (
    SELECT category AS code, category_name AS name FROM current WHERE category IS NOT NULL AND category_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY d DESC, category_name) = 1),
vendors AS (
    SELECT vendor_num AS code, vendor_name AS name FROM current WHERE vendor_num IS NOT NULL AND vendor_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_num ORDER BY d DESC, vendor_name) = 1),
filled AS (
    SELECT *, coalesce(own, store_county) AS county_id, coalesce(category, item_category) AS category_code, coalesce(vendor_num, item_vendor) AS vendor_code
    FROM current LEFT JOIN stores USING (store_num) LEFT JOIN item_categories USING (item_num) LEFT JOIN item_vendors USING (item_num))
SELECT invoice_num, d AS sale_date, store_num, f.county_id, replace(county, ' County', '') AS county, category_code AS category,
       CASE WHEN category_code IS NULL THEN category_name ELSE c.name END AS category_name, vendor_code AS vendor_num,
       CASE WHEN vendor_code IS NULL THEN vendor_name ELSE v.name END AS vendor_name, item_num, bottle_sold, volume_sold_ltr,
       CAST(substr(sale, 2) AS DECIMAL(8,2)) AS amount, own IS NULL AND store_county IS NOT NULL AS county_filled,
       category IS NULL AND item_category IS NOT NULL AS category_filled, vendor_num IS NULL AND item_vendor IS NOT NULL AS vendor_filled
FROM filled f LEFT JOIN county_census s ON s.county_id = f.county_id LEFT JOIN categories c ON c.code = category_code LEFT JOIN vendors v ON v.code = vendor_code
