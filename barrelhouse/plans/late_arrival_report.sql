-- Lines, late lines (over 30 days) and the worst delay per sale month.
WITH t AS (
    SELECT strptime(date, '%m/%d/%Y')::DATE AS d,
           date_diff('day', strptime(date, '%m/%d/%Y')::DATE, CAST(received_at AS DATE)) AS delay
    FROM liquor_invoices
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM t GROUP BY 1, 2
