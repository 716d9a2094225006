SELECT 'product' AS dimension, productid AS member_id,
       (productid NOT IN (SELECT product_id FROM stored_products)) IS TRUE AS admitted
FROM sales_arrivals ANTI JOIN stored_products ON productid = product_id
UNION
SELECT 'retailer', retailerid, (retailerid NOT IN (SELECT retailer_id FROM stored_retailers)) IS TRUE
FROM sales_arrivals ANTI JOIN stored_retailers ON retailerid = retailer_id
