-- Retail amount, bottle cost and margin per vendor and sale year.
WITH g AS (
    SELECT vendor_num, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
           CAST(sum(CAST(substr(sale, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS amount,
           CAST(sum(bottle_sold * CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS cost
    FROM liquor_invoices GROUP BY 1, 2
)
SELECT vendor_num, year, amount, cost, CAST(amount - cost AS DECIMAL(18,2)) AS margin FROM g
