-- Rows, distinct lines, repeats, arrival window and sale-date range per delivered file.
WITH d AS (
    SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM liquor_invoices) GROUP BY file_name
), s AS (
    SELECT file_name, count(*) AS rows, count(DISTINCT invoice_num) AS distinct_lines,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           min(strptime(date, '%m/%d/%Y')::DATE) AS min_sale_date,
           max(strptime(date, '%m/%d/%Y')::DATE) AS max_sale_date
    FROM liquor_invoices GROUP BY file_name
)
SELECT s.file_name, CAST(s.rows AS BIGINT) AS rows, CAST(s.distinct_lines AS BIGINT) AS distinct_lines,
       CAST(s.rows - d.distinct_rows AS BIGINT) AS repeated_rows,
       s.first_received_at, s.last_received_at, s.min_sale_date, s.max_sale_date
FROM s JOIN d ON s.file_name IS NOT DISTINCT FROM d.file_name
