-- For every sale month and later month end: the latest version received by then of every line, counted and summed.
WITH rows AS (
    SELECT DISTINCT invoice_num, received_at, strptime(date, '%m/%d/%Y') AS d, volume_sold_ltr, CAST(substr(sale, 2) AS DECIMAL(8,2)) AS money
    FROM liquor_invoices),
ends AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', (SELECT max(received_at) FROM rows)), INTERVAL 1 MONTH)) AS DATE) AS m FROM rows),
grid AS (
    SELECT s.m AS sale_month, e.m AS known_month
    FROM (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS m FROM rows) s JOIN ends e ON e.m >= s.m),
spans AS (
    SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS from_month,
           CAST(date_trunc('month', lead(received_at) OVER (PARTITION BY invoice_num ORDER BY received_at)) AS DATE) AS until_month FROM rows)
SELECT g.sale_month, last_day(g.known_month) AS as_of, count(s.invoice_num) AS lines,
       CAST(coalesce(sum(s.volume_sold_ltr), 0) AS DECIMAL(22,2)) AS volume_liters, CAST(coalesce(sum(s.money), 0) AS DECIMAL(18,2)) AS amount
FROM grid g LEFT JOIN spans s ON CAST(date_trunc('month', s.d) AS DATE) = g.sale_month
     AND s.from_month <= g.known_month AND (s.until_month IS NULL OR s.until_month > g.known_month)
GROUP BY ALL
