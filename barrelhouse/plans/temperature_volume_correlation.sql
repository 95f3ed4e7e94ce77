-- Per weather-station city, correlation of daily litres with the day's temperature.
WITH dim AS (
    SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
    FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
), daily AS (
    SELECT date, city, avg(CAST(temperature AS DOUBLE)) AS t
    FROM dim WHERE temperature IS NOT NULL AND temperature <> -99.0 GROUP BY 1, 2
), days AS (
    SELECT d.city, d.date, d.t, CAST(sum(l.volume_sold_ltr) AS DOUBLE) AS v
    FROM liquor_invoices l JOIN daily d
      ON strptime(l.date, '%m/%d/%Y')::DATE = d.date AND l.city = d.city
    GROUP BY 1, 2, 3
), per_city AS (
    SELECT city, count(*) AS days,
           CASE WHEN count(*) >= 2 AND min(t) < max(t) AND min(v) < max(v) THEN corr(t, v) END AS correlation
    FROM days GROUP BY city
)
SELECT c.city, CAST(coalesce(p.days, 0) AS BIGINT) AS days, p.correlation
FROM (SELECT DISTINCT city FROM daily) c LEFT JOIN per_city p ON c.city = p.city
