WITH records AS (FROM sales_feed)
SELECT delivery_id, line_no,
       coalesce(try_cast(t.productid AS TINYINT), 0) AS productid,
       coalesce(try_cast(t.retailerid AS TINYINT), 0) AS retailerid,
       coalesce(try_cast(t.quantity AS TINYINT), 0) AS quantity,
       (least(t.productid, t.retailerid, t.quantity) < -128 OR greatest(t.productid, t.retailerid, t.quantity) > 127)
           IS TRUE AS value_lost
FROM $typed t
