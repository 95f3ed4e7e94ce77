-- Yearly change in sales of each category by prices, quantities, new items and dropped items.
WITH current AS (
    SELECT *, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS money FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) WHERE rn = 1),
items AS (SELECT item_num, min(upper(category_name)) AS category_name FROM current GROUP BY ALL),
sold AS (SELECT item_num, year, sum(bottle_sold) AS q, sum(money) AS a FROM current GROUP BY ALL),
pairs AS (
    SELECT coalesce(n.item_num, p.item_num) AS item_num, coalesce(n.year, p.year + 1) AS year,
           coalesce(n.q, 0) AS q1, coalesce(n.a, 0) AS a1, coalesce(p.q, 0) AS q0, coalesce(p.a, 0) AS a0
    FROM sold n FULL JOIN sold p ON n.item_num = p.item_num AND n.year = p.year + 1)
SELECT category_name, year, CAST(sum(a1) AS DECIMAL(18,2)) AS amount, CAST(sum(a0) AS DECIMAL(18,2)) AS prior_amount,
       coalesce(sum(CAST(a1 AS DOUBLE) - q1 * CAST(a0 AS DOUBLE) / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum((q1 - q0) * CAST(a0 AS DOUBLE) / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS quantity_effect,
       CAST(coalesce(sum(a1) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS DECIMAL(18,2)) AS new_items,
       CAST(coalesce(-sum(a0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS DECIMAL(18,2)) AS dropped_items
FROM pairs JOIN items USING (item_num)
WHERE year > (SELECT min(year) FROM current) AND year <= (SELECT max(year) FROM current) GROUP BY ALL
