-- Iowa census measures joined with the county crime rate.
SELECT DISTINCT c.county, c.total_pop, c.men, c.women, c.hispanic, c.white, c.black, c.native, c.asian, c.pacific, c.voting_age_citizen, c.income, c.income_per_cap, c.poverty, c.child_poverty, c.unemployment, r.crime_rate_per_100000
FROM (SELECT left(county, greatest(length(county) - 7, 0)) AS county, total_pop, men, women, CAST(hispanic AS DECIMAL(4,1)) AS hispanic, CAST(white AS DECIMAL(4,1)) AS white, CAST(black AS DECIMAL(4,1)) AS black, CAST(native AS DECIMAL(4,1)) AS native, CAST(asian AS DECIMAL(4,1)) AS asian, CAST(pacific AS DECIMAL(4,1)) AS pacific, voting_age_citizen, income, income_per_cap, CAST(poverty AS DECIMAL(4,1)) AS poverty, CAST(child_poverty AS DECIMAL(4,1)) AS child_poverty, CAST(unemployment AS DECIMAL(4,1)) AS unemployment
      FROM county_census WHERE state = 'Iowa') c
JOIN (SELECT left(county_name, greatest(length(county_name) - 11, 0)) AS county,
             CAST(round(crime_rate_per_100000, 1) AS DECIMAL(7,1)) AS crime_rate_per_100000
      FROM county_crime WHERE county_name LIKE '%IA') r ON c.county = r.county
