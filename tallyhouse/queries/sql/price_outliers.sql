WITH priced AS (
        SELECT saleid AS sale_id, productid AS product_id, price FROM sales_raw WHERE price > 0 AND productid <> 0),
     medians AS (
        SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product_id)
SELECT sale_id, product_id, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE price >= median_price::DECIMAL(38,4) * 10 OR price::DECIMAL(38,4) * 10 <= median_price
