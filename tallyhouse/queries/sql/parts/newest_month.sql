-- The raw sales in the month of the greatest date.
SELECT * FROM sales_raw WHERE date >= (SELECT date_trunc('month', max(date)) FROM sales_raw)
