SELECT * FROM $exported_sales WHERE saleid IS NOT NULL
