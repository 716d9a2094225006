-- The raw sales with their month and total, and the conditions that reports put on them.
SELECT *, year(date)::INT AS year, month(date)::INT AS month, price::DECIMAL(38,4) * quantity AS total,
       price > 0 AND quantity > 0 AS earns, date <> DATE '1970-01-01' AS dated
FROM sales_raw
