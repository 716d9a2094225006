-- The rows of `sales` under warehouse names, with their totals.
SELECT saleid AS sale_id, date AS sale_date, productid AS product_id, productname AS product_name, brand, category,
       retailerid AS retailer_id, retailername AS retailer_name, channel, location, price, quantity,
       price::DECIMAL(38,4) * quantity AS total
FROM sales
