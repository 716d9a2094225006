SELECT delivery_id, line_no, saleid,
       CASE WHEN saleid IS NULL THEN 'bad_key'
            WHEN saleid IN (SELECT saleid FROM sales_raw) THEN 'key_exists'
            WHEN count(*) OVER same_id > count(*) OVER same_values THEN 'conflict'
            WHEN row_number() OVER (same_id ORDER BY delivery_id, line_no) = 1 THEN 'loaded'
            ELSE 'copy' END AS outcome
FROM $clean_sales
WINDOW same_id AS (PARTITION BY saleid),
       same_values AS (PARTITION BY saleid, productid, productname, brand, category, retailerid, retailername,
                                    channel, location, quantity, price, date)
