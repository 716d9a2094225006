WITH first_sales AS $ingest_csv_replace,
     gate AS (SELECT status = 'passed' AS rebuilt FROM $warehouse_gated_build WHERE model = 'dim_products')
SELECT DISTINCT productid AS product_id, productname AS product_name, brand AS brand_name, category AS category_name,
       rebuilt
FROM (SELECT *, false AS rebuilt FROM first_sales UNION ALL BY NAME SELECT *, true AS rebuilt FROM sales_raw)
JOIN gate USING (rebuilt)
