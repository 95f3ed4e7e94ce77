-- Lines, litres and city-days per weekday (Sunday = 1) and 10-degree band in Iowa weather-station cities.
WITH dim AS (
    SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
    FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
), daily AS (
    SELECT date, city, avg(CAST(temperature AS DOUBLE)) AS t
    FROM dim WHERE temperature IS NOT NULL AND temperature <> -99.0 GROUP BY 1, 2
), joined AS (
    SELECT d.date, d.city, d.t, l.volume_sold_ltr
    FROM liquor_invoices l JOIN daily d
      ON strptime(l.date, '%m/%d/%Y')::DATE = d.date AND l.city = d.city
)
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS dayofweek, CAST(floor(t / 10) * 10 AS INTEGER) AS band,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(volume_sold_ltr) AS DECIMAL(22,2)) AS volume_liters,
       CAST(count(DISTINCT (date, city)) AS BIGINT) AS city_days
FROM joined GROUP BY 1, 2
