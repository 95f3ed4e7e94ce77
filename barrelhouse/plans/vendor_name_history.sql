-- Each vendor's names with first and last use, version number and current flag.
WITH s AS (
    SELECT vendor_num, vendor_name, min(strptime(date, '%m/%d/%Y')::DATE) AS first_sale_date,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices WHERE vendor_num IS NOT NULL GROUP BY 1, 2
), v AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY vendor_num ORDER BY first_sale_date, vendor_name NULLS FIRST) AS INTEGER) AS version FROM s
)
SELECT vendor_num, vendor_name, version, first_sale_date, last_sale_date,
       row_number() OVER (PARTITION BY vendor_num ORDER BY last_sale_date DESC, version DESC) = 1 AS is_current
FROM v
