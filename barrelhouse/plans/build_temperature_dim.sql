-- Distinct Iowa readings by date and city.
SELECT DISTINCT make_date(year, month, day) AS date, city, temperature
FROM temperature_readings WHERE country = 'US' AND state = 'Iowa'
