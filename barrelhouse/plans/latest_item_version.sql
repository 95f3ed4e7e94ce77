-- One row per item with the vendor, names, size and prices of its most recently sold version.
WITH v AS (
    SELECT item_num, vendor_num, item_name, vendor_name, bottle_volume,
           CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2)) AS state_bottle_cost,
           CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS state_bottle_retail,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices GROUP BY 1, 2, 3, 4, 5, 6, 7
), r AS (
    SELECT *, row_number() OVER (PARTITION BY item_num ORDER BY last_sale_date DESC,
        vendor_num ASC NULLS LAST, item_name ASC NULLS LAST, vendor_name ASC NULLS LAST,
        bottle_volume ASC NULLS LAST, state_bottle_cost ASC NULLS LAST,
        state_bottle_retail ASC NULLS LAST) AS rn FROM v
)
SELECT CAST(item_num AS INTEGER) AS item_id, CAST(vendor_num AS INTEGER) AS brand_id, item_name,
       vendor_name AS brand_name, bottle_volume, state_bottle_cost, state_bottle_retail, last_sale_date
FROM r WHERE rn = 1
