-- Invoice lines of matched Iowa counties with the census id, population and income.
SELECT l.*, c.county_id, c.total_pop, c.income_per_cap
FROM liquor_invoices l
JOIN (SELECT replace(county, ' County', '') AS county, county_id, total_pop, income_per_cap
      FROM county_census WHERE state = 'Iowa') c ON l.county_name = c.county
