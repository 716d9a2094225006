-- The fact columns of `sales`.
SELECT sale_id, sale_date, product_id, retailer_id, price, quantity, total FROM $staged
