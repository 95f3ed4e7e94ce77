-- Each item's price versions with first and last sale dates, version number and current flag.
WITH s AS (
    SELECT item_num, CAST(substr(state_bottle_cost, 2) AS DECIMAL(8,2)) AS state_bottle_cost,
           CAST(substr(state_bottle_retail, 2) AS DECIMAL(8,2)) AS state_bottle_retail,
           min(strptime(date, '%m/%d/%Y')::DATE) AS first_sale_date,
           max(strptime(date, '%m/%d/%Y')::DATE) AS last_sale_date
    FROM liquor_invoices GROUP BY 1, 2, 3
), v AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_num ORDER BY first_sale_date,
        state_bottle_cost NULLS FIRST, state_bottle_retail NULLS FIRST) AS INTEGER) AS version FROM s
)
SELECT item_num, state_bottle_cost, state_bottle_retail, version, first_sale_date, last_sale_date,
       row_number() OVER (PARTITION BY item_num ORDER BY last_sale_date DESC, version DESC) = 1 AS is_current
FROM v
