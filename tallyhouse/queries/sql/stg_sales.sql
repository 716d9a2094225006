WITH sales AS (FROM sales_raw) SELECT * FROM $staged
