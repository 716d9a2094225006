SELECT * FROM sales_raw
