SELECT * FROM stored_brands
UNION ALL
SELECT (SELECT coalesce(max(brand_id), 0) FROM stored_brands) + row_number() OVER (ORDER BY brand), brand,
       DATE '2024-03-11', NULL, true
FROM sales_arrivals ANTI JOIN stored_brands ON brand = brand_name
WHERE brand IS NOT NULL
GROUP BY brand
