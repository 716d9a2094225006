SELECT * FROM $clean_sales WHERE date = DATE '1970-01-01'
