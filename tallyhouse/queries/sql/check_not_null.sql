SELECT arrival_id, 'saleid' AS column_name, saleid AS sale_id FROM sales_arrivals WHERE saleid IS NULL
UNION SELECT arrival_id, 'productid', saleid FROM sales_arrivals WHERE productid IS NULL
UNION SELECT arrival_id, 'productname', saleid FROM sales_arrivals WHERE productname IS NULL
UNION SELECT arrival_id, 'quantity', saleid FROM sales_arrivals WHERE quantity IS NULL
UNION SELECT arrival_id, 'price', saleid FROM sales_arrivals WHERE price IS NULL
UNION SELECT arrival_id, 'date', saleid FROM sales_arrivals WHERE date IS NULL
