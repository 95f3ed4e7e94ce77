-- Items whose state bottle cost changed within a sale year.
SELECT item_num, CAST(year(strptime(date, '%m/%d/%Y')) AS INTEGER) AS year,
       CAST(count(DISTINCT CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2))) AS BIGINT) AS distinct_costs,
       min(CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2))) AS min_cost,
       max(CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2))) AS max_cost
FROM liquor_invoices GROUP BY 1, 2
HAVING count(DISTINCT CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2))) > 1
