WITH sales AS (FROM sales_raw WHERE date = (SELECT max(date) FROM sales_raw)) SELECT * FROM $facts
