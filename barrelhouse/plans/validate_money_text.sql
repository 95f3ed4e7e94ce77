-- Every malformed or null money value of the invoice lines.
WITH long AS (
    SELECT invoice_num, file_name, 'state_bottle_cost' AS column_name, state_bottle_cost AS value FROM liquor_invoices
    UNION ALL SELECT invoice_num, file_name, 'state_bottle_retail', state_bottle_retail FROM liquor_invoices
    UNION ALL SELECT invoice_num, file_name, 'sale', sale FROM liquor_invoices
)
SELECT * FROM long WHERE value IS NULL OR NOT regexp_full_match(value, '\$[0-9]{1,6}\.[0-9]{2}')
