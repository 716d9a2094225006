WITH records AS (FROM sales_feed) SELECT * FROM $cleaned
