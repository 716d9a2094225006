-- What an incremental run takes: of the arrivals dated after all raw sales, the last of each sale.
SELECT * FROM sales_arrivals
WHERE coalesce(date > (SELECT max(date) FROM sales_raw), true)
QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY arrival_id DESC) = 1
