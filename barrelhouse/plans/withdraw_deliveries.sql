-- What becomes of each line of the files that brought something on a Monday, once these files are withdrawn.
WITH files AS (SELECT DISTINCT file_name FROM liquor_invoices WHERE isodow(received_at) = 1),
withdrawn AS (SELECT invoice_num, max(received_at) AS withdrawn_at FROM liquor_invoices SEMI JOIN files USING (file_name) GROUP BY ALL),
others AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices ANTI JOIN files USING (file_name))
SELECT invoice_num, CASE WHEN file_name IS NULL THEN 'removed' WHEN received_at < withdrawn_at THEN 'restored' ELSE 'kept' END AS outcome,
       file_name AS current_file, bottle_sold AS current_bottle_sold
FROM withdrawn LEFT JOIN (SELECT * FROM others WHERE rn = 1) USING (invoice_num)
