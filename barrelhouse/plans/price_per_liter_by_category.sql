-- Average price per litre in each category.
WITH g AS (
    SELECT category_name,
           CAST(sum(CAST(substr(sale, 2) AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS amount,
           CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
    FROM liquor_invoices GROUP BY 1
)
SELECT category_name, amount, volume_liters,
       CASE WHEN volume_liters <> 0 THEN CAST(amount AS DOUBLE) / CAST(volume_liters AS DOUBLE) END AS price_per_liter
FROM g
