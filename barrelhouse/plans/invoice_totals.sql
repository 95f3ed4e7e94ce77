-- Totals per invoice over the latest version of each of its lines.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn
        FROM liquor_invoices) WHERE rn = 1
)
SELECT left(invoice_num, length(invoice_num) - 3) AS invoice, min(store_num) AS store_num,
       min(strptime(date, '%m/%d/%Y')::DATE) AS sale_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(bottle_sold) AS BIGINT) AS bottles,
       CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters,
       CAST(sum(CAST(substr(sale, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS amount
FROM cur GROUP BY 1
