-- The arrivals without the rows that were delivered twice.
SELECT DISTINCT * FROM sales_arrivals
