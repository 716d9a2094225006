WITH keys(table_name, key_value) AS (
    SELECT 'sales_arrivals', saleid FROM sales_arrivals
    UNION ALL SELECT 'stored_products', product_id FROM stored_products
    UNION ALL SELECT 'stored_retailers', retailer_id FROM stored_retailers)
SELECT table_name, key_value, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(key_value) > 1
