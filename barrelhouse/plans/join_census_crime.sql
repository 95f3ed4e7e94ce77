-- Iowa census rows paired with crime rows by county names shortened by 7 and 11 characters.
SELECT c.county_key, CAST(c.county_id AS INTEGER) AS county_id, c.county, r.county_name AS crime_county_name,
       c.total_pop, CAST(round(r.crime_rate_per_100000, 1) AS DECIMAL(7,1)) AS crime_rate_per_100000
FROM (SELECT *, left(county, greatest(length(county) - 7, 0)) AS county_key
      FROM county_census WHERE state = 'Iowa') c
JOIN (SELECT *, left(county_name, greatest(length(county_name) - 11, 0)) AS county_key
      FROM county_crime WHERE county_name LIKE '%IA') r ON c.county_key = r.county_key
