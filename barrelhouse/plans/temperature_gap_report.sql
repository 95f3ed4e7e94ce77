-- Per place, the span of usable readings, days with a reading and days missing.
WITH usable AS (
    SELECT country, state, city,
           TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d
    FROM temperature_readings
    WHERE city IS NOT NULL AND temperature IS NOT NULL AND temperature <> -99.0
      AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
)
SELECT country, state, city, min(d) AS first_date, max(d) AS last_date,
       CAST(count(DISTINCT d) AS BIGINT) AS days_with_reading,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d) AS BIGINT) AS missing_days
FROM usable WHERE d IS NOT NULL GROUP BY 1, 2, 3
