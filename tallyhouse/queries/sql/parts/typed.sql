-- The text `records` with their sale fields typed. What is missing or unreadable is null.
SELECT * REPLACE (
    if(regexp_full_match(saleid, '[+-]?[0-9]+'), try_cast(saleid AS BIGINT), NULL) AS saleid,
    if(regexp_full_match(productid, '[+-]?[0-9]+'), try_cast(productid AS BIGINT), NULL) AS productid,
    if(regexp_full_match(retailerid, '[+-]?[0-9]+'), try_cast(retailerid AS BIGINT), NULL) AS retailerid,
    if(regexp_full_match(quantity, '[+-]?[0-9]+'), try_cast(quantity AS BIGINT), NULL) AS quantity,
    if(regexp_full_match(price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
       try_cast(price AS DECIMAL(18,4)), NULL) AS price,
    if(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001', try_cast(date AS DATE), NULL) AS date,
    nullif(productname, '') AS productname, nullif(brand, '') AS brand, nullif(category, '') AS category,
    nullif(retailername, '') AS retailername, nullif(channel, '') AS channel)
FROM records
