-- Distinct item, vendor and price combinations.
SELECT DISTINCT CAST(item_num AS INTEGER) AS item_id, CAST(vendor_num AS INTEGER) AS brand_id, item_name,
       vendor_name AS brand_name, bottle_volume,
       CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2)) AS state_bottle_cost,
       CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS state_bottle_retail
FROM liquor_invoices
