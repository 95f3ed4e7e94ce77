-- Invoice lines delivered in more than one differing version.
WITH v AS (
    SELECT invoice_num, date, store_num, store_name, address, city, zip, store_location, county_num, county_name, category, category_name, vendor_num, vendor_name, item_num, item_name, pack, bottle_volume, state_bottle_cost, state_bottle_retail, bottle_sold, sale, volume_sold_ltr, volume_sold_gal, min(received_at) AS f, max(received_at) AS l
    FROM liquor_invoices GROUP BY invoice_num, date, store_num, store_name, address, city, zip, store_location, county_num, county_name, category, category_name, vendor_num, vendor_name, item_num, item_name, pack, bottle_volume, state_bottle_cost, state_bottle_retail, bottle_sold, sale, volume_sold_ltr, volume_sold_gal
)
SELECT invoice_num, CAST(count(*) AS BIGINT) AS versions, min(f) AS first_received_at,
       max(l) AS last_received_at, arg_min(bottle_sold, f) AS first_bottle_sold,
       arg_max(bottle_sold, l) AS last_bottle_sold
FROM v GROUP BY invoice_num HAVING count(*) > 1
