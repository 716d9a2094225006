SELECT DISTINCT productid AS product_id, productname AS product_name, category_id, brand_id,
       s.category AS category_name, DATE '2024-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM sales_raw s
LEFT JOIN $dim_brands b ON b.brand_name = s.brand
LEFT JOIN $dim_categories c ON c.category_name = s.category
