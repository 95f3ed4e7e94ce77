-- Items of the latest version of every line, paired within invoices.
WITH held AS (
    SELECT DISTINCT substr(invoice_num, 1, length(invoice_num) - 3) AS invoice, item_num FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) WHERE rn = 1),
holding AS (SELECT item_num, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
    SELECT a.item_num, b.item_num AS partner, count(*) AS together
    FROM held a JOIN held b ON a.invoice = b.invoice AND a.item_num <> b.item_num GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY item_num ORDER BY together DESC, partner) AS rank FROM pairs)
SELECT item_num, CAST(rank AS INTEGER) AS rank, partner AS partner_item_num, together AS invoices_together, together / a.n AS confidence,
       together / a.n / (b.n / (SELECT count(DISTINCT invoice) FROM held)) AS lift
FROM best JOIN holding a USING (item_num) JOIN holding b ON b.item_num = partner WHERE rank <= 5
