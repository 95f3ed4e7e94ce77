-- Per category, the least-squares line of daily litres on temperature (zeros included).
WITH dim AS (
    SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
    FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
), daily AS (
    SELECT date, city, avg(CAST(temperature AS DOUBLE)) AS t
    FROM dim WHERE temperature IS NOT NULL AND temperature <> -99.0 GROUP BY 1, 2
), joined AS (
    SELECT d.date, d.city, d.t, l.category_name, l.volume_sold_ltr
    FROM liquor_invoices l JOIN daily d
      ON strptime(l.date, '%m/%d/%Y')::DATE = d.date AND l.city = d.city
), pairs AS (SELECT DISTINCT date, city, t FROM joined),
cats AS (SELECT DISTINCT category_name FROM joined),
y AS (SELECT date, city, category_name, CAST(sum(volume_sold_ltr) AS DOUBLE) AS v FROM joined GROUP BY 1, 2, 3),
grid AS (
    SELECT c.category_name, p.t, coalesce(y.v, 0) AS v
    FROM cats c CROSS JOIN pairs p
    LEFT JOIN y ON y.date = p.date AND y.city = p.city AND y.category_name IS NOT DISTINCT FROM c.category_name
)
SELECT category_name, CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND min(t) < max(t) THEN regr_slope(v, t) END AS slope,
       CASE WHEN count(*) >= 2 AND min(t) < max(t) THEN regr_intercept(v, t) END AS intercept
FROM grid GROUP BY category_name
