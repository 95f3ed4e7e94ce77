-- Every store against every other: the least great-circle distance, ties within a millimetre to the smaller number.
WITH found AS (
    SELECT store_num, strptime(date, '%m/%d/%Y') AS d,
           TRY_CAST(regexp_extract(store_location, '\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z', 1) AS DECIMAL(9,6)) AS lat,
           TRY_CAST(regexp_extract(store_location, '\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z', 2) AS DECIMAL(9,6)) AS long
    FROM liquor_invoices),
stores AS (
    SELECT store_num, radians(CAST(lat AS DOUBLE)) AS a, radians(CAST(long AS DOUBLE)) AS b FROM (
        SELECT *, row_number() OVER (PARTITION BY store_num ORDER BY d DESC, lat, long) AS rn FROM found
        WHERE abs(lat) <= 90 AND abs(long) <= 180) WHERE rn = 1),
far AS (
    SELECT s.store_num, r.store_num AS rival,
           2 * 6371 * asin(least(1, sqrt(sin((r.a - s.a) / 2) ** 2 + cos(s.a) * cos(r.a) * sin((r.b - s.b) / 2) ** 2))) AS km
    FROM stores s LEFT JOIN stores r ON r.store_num <> s.store_num)
SELECT store_num, rival AS rival_store_num, km AS distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY store_num ORDER BY round(km, 6), rival) AS rn FROM far) WHERE rn = 1
