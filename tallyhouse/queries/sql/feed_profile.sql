WITH records AS (
    SELECT delivery_id, saleid,
           [saleid, productid, productname, brand, category, retailerid, retailername, channel, location, quantity,
            price, date] AS fields
    FROM sales_feed)
SELECT delivery_id, count(*) AS row_count, count(*) FILTER (copies > 1) AS duplicated_rows,
       count(*) FILTER (list_count(fields) < 12) AS rows_with_nulls,
       count(*) FILTER (same_id > 1) > 0 AS has_duplicate_ids
FROM (SELECT *, count(*) OVER (PARTITION BY delivery_id, fields) AS copies,
             count(*) OVER (PARTITION BY delivery_id, saleid) AS same_id
      FROM records)
GROUP BY delivery_id
UNION ALL
SELECT NULL, count(*), count(*) FILTER (copies > 1), count(*) FILTER (list_count(fields) < 12),
       count(*) FILTER (same_id > 1) > 0
FROM (SELECT *, count(*) OVER (PARTITION BY fields) AS copies, count(*) OVER (PARTITION BY saleid) AS same_id
      FROM records)
