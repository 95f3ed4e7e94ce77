-- Litres per category and 10-degree band in Iowa weather-station cities.
WITH dim AS (
    SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
    FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
), daily AS (
    SELECT date, city, avg(CAST(temperature AS DOUBLE)) AS t
    FROM dim WHERE temperature IS NOT NULL AND temperature <> -99.0 GROUP BY 1, 2
)
SELECT l.category_name, CAST(floor(d.t / 10) * 10 AS INTEGER) AS band,
       CAST(sum(l.volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters
FROM liquor_invoices l JOIN daily d
  ON strptime(l.date, '%m/%d/%Y')::DATE = d.date AND l.city = d.city
GROUP BY 1, 2
