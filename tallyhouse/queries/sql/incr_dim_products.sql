SELECT * FROM stored_products
UNION ALL
SELECT productid, productname, min(category_id), min(brand_id), category, DATE '2024-03-11', NULL, true
FROM (FROM sales_arrivals ANTI JOIN stored_products ON productid = product_id WHERE productid IS NOT NULL)
LEFT JOIN $incr_dim_brands ON brand = brand_name
LEFT JOIN $incr_dim_categories ON category = category_name
GROUP BY productid, productname, category, brand
