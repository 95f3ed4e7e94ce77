-- Runs of sale dates on which a store's or an item's attributes stay the same.
WITH current AS (
    SELECT *, CAST(strptime(date, '%m/%d/%Y') AS DATE) AS d FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_num ORDER BY received_at DESC) AS rn FROM liquor_invoices) WHERE rn = 1),
days AS (
    SELECT 'store' AS dimension, store_num AS id, d, min(store_name) AS a, min(address) AS b, NULL AS c, count(*) AS lines FROM current GROUP BY ALL
    UNION ALL
    SELECT 'item', item_num, d, min(item_name), min(state_bottle_cost), min(state_bottle_retail), count(*) FROM current GROUP BY ALL),
filled AS (
    SELECT dimension, id, d, lines,
           coalesce(last_value(a IGNORE NULLS) OVER past, first_value(a IGNORE NULLS) OVER future) AS a,
           coalesce(last_value(b IGNORE NULLS) OVER past, first_value(b IGNORE NULLS) OVER future) AS b,
           coalesce(last_value(c IGNORE NULLS) OVER past, first_value(c IGNORE NULLS) OVER future) AS c
    FROM days WINDOW past AS (PARTITION BY dimension, id ORDER BY d ROWS UNBOUNDED PRECEDING),
                     future AS (PARTITION BY dimension, id ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
marked AS (
    SELECT *, lag(d) OVER w IS NULL OR lag(a) OVER w IS DISTINCT FROM a OR lag(b) OVER w IS DISTINCT FROM b OR lag(c) OVER w IS DISTINCT FROM c AS starts
    FROM filled WINDOW w AS (PARTITION BY dimension, id ORDER BY d)),
numbered AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY dimension, id ORDER BY d) AS INTEGER) AS version FROM marked),
spans AS (SELECT dimension, id, version, a, b, c, min(d) AS valid_from, CAST(sum(lines) AS BIGINT) AS lines FROM numbered GROUP BY ALL)
SELECT dimension, id, version, valid_from, CAST(lead(valid_from) OVER (PARTITION BY dimension, id ORDER BY version) - 1 AS DATE) AS valid_to,
       CASE dimension WHEN 'store' THEN a END AS store_name, CASE dimension WHEN 'store' THEN b END AS address, CASE dimension WHEN 'item' THEN a END AS item_name,
       CASE dimension WHEN 'item' THEN CAST(substr(b, 2) AS DECIMAL(8,2)) END AS state_bottle_cost,
       CASE dimension WHEN 'item' THEN CAST(substr(c, 2) AS DECIMAL(8,2)) END AS state_bottle_retail, lines
FROM spans
