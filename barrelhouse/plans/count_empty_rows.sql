-- Rows whose columns are all null, per raw table.
SELECT 'liquor_invoices' AS table_name, CAST(count(*) FILTER (WHERE invoice_num IS NULL AND date IS NULL AND store_num IS NULL AND store_name IS NULL AND address IS NULL AND city IS NULL AND zip IS NULL AND store_location IS NULL AND county_num IS NULL AND county_name IS NULL AND category IS NULL AND category_name IS NULL AND vendor_num IS NULL AND vendor_name IS NULL AND item_num IS NULL AND item_name IS NULL AND pack IS NULL AND bottle_volume IS NULL AND state_bottle_cost IS NULL AND state_bottle_retail IS NULL AND bottle_sold IS NULL AND sale IS NULL AND volume_sold_ltr IS NULL AND volume_sold_gal IS NULL AND file_name IS NULL AND received_at IS NULL) AS BIGINT) AS empty_rows FROM liquor_invoices UNION ALL
SELECT 'temperature_readings' AS table_name, CAST(count(*) FILTER (WHERE region IS NULL AND country IS NULL AND state IS NULL AND city IS NULL AND month IS NULL AND day IS NULL AND year IS NULL AND temperature IS NULL) AS BIGINT) AS empty_rows FROM temperature_readings UNION ALL
SELECT 'county_census' AS table_name, CAST(count(*) FILTER (WHERE county_id IS NULL AND state IS NULL AND county IS NULL AND total_pop IS NULL AND men IS NULL AND women IS NULL AND hispanic IS NULL AND white IS NULL AND black IS NULL AND native IS NULL AND asian IS NULL AND pacific IS NULL AND voting_age_citizen IS NULL AND income IS NULL AND income_err IS NULL AND income_per_cap IS NULL AND income_per_cap_err IS NULL AND poverty IS NULL AND child_poverty IS NULL AND professional IS NULL AND service IS NULL AND office IS NULL AND construction IS NULL AND production IS NULL AND drive IS NULL AND carpool IS NULL AND transit IS NULL AND walk IS NULL AND other_transp IS NULL AND work_at_home IS NULL AND mean_commute IS NULL AND employed IS NULL AND private_work IS NULL AND public_work IS NULL AND self_employed IS NULL AND family_work IS NULL AND unemployment IS NULL) AS BIGINT) AS empty_rows FROM county_census UNION ALL
SELECT 'county_crime' AS table_name, CAST(count(*) FILTER (WHERE county_name IS NULL AND crime_rate_per_100000 IS NULL AND index_1 IS NULL AND edition IS NULL AND part IS NULL AND idno IS NULL AND cpoparst IS NULL AND cpopcrim IS NULL AND ag_arrst IS NULL AND ag_off IS NULL AND covind IS NULL AND index_2 IS NULL AND modindx IS NULL AND murder IS NULL AND rape IS NULL AND robbery IS NULL AND agasslt IS NULL AND burglry IS NULL AND larceny IS NULL AND mvtheft IS NULL AND arson IS NULL AND population IS NULL AND fips_st IS NULL AND fips_cty IS NULL) AS BIGINT) AS empty_rows FROM county_crime
