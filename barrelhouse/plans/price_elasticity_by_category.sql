-- Slopes of log bottles on log price over item months, centred per item; categories add up their items' sums.
WITH current AS (
    SELECT *, strptime(date, '%m/%d/%Y') AS d, CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) WHERE rn = 1),
named AS (SELECT item_num, min(upper(category_name)) AS category_name FROM current GROUP BY ALL),
points AS (
    SELECT item_num, CAST(CAST(sum(price * bottle_sold) * 100 AS BIGINT) AS DOUBLE) / sum(bottle_sold) AS p, ln(sum(bottle_sold)) AS y
    FROM current GROUP BY item_num, date_trunc('month', d) HAVING sum(bottle_sold) > 0 AND sum(price * bottle_sold) > 0),
centred AS (
    SELECT item_num, p, ln(p) - avg(ln(p)) OVER (PARTITION BY item_num) AS x, y - avg(y) OVER (PARTITION BY item_num) AS y FROM points),
items AS (
    SELECT category_name, item_num, count(*) AS months, CASE WHEN min(p) <> max(p) THEN sum(x * y) END AS sxy, CASE WHEN min(p) <> max(p) THEN sum(x * x) END AS sxx
    FROM centred JOIN named USING (item_num) GROUP BY ALL)
SELECT category_name, item_num, months, sxy / sxx AS elasticity FROM items
UNION ALL
SELECT category_name, NULL, CAST(sum(months) AS BIGINT), sum(sxy) / sum(sxx) FROM items GROUP BY category_name
