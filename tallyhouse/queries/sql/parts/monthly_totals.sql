-- The monthly rollup of `sales` under the names in `products` and `retailers`.
SELECT year(date)::INT AS year, month(date)::INT AS month, p.product_name, r.retailer_name, r.channel,
       sum(quantity)::BIGINT AS total_quantity, sum(price::DECIMAL(38,4) * quantity) AS total_revenue
FROM sales s
JOIN products p ON p.product_id = s.productid
JOIN retailers r ON r.retailer_id = s.retailerid
WHERE quantity > 0 AND price::DECIMAL(38,4) * quantity > 0
GROUP BY ALL
