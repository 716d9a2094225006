-- The last arrival of each sale.
SELECT * FROM sales_arrivals QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY arrival_id DESC) = 1
