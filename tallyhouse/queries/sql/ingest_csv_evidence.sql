SELECT * EXCLUDE (fields), list_count(fields) < 12 AS has_nulls,
       count(*) OVER (PARTITION BY fields) > 1 AS is_duplicated, count(*) OVER (PARTITION BY saleid) > 1 AS id_repeated
FROM (SELECT *, [saleid, productid, productname, brand, category, retailerid, retailername, channel, location,
                 quantity, price, date] AS fields
      FROM $csv_scan)
QUALIFY has_nulls OR id_repeated
