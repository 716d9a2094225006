SELECT 'stg_sales' AS model, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(total), 0) AS total_revenue
FROM $stg_sales
UNION ALL SELECT 'dim_brands', count(*), NULL, NULL FROM $dim_brands
UNION ALL SELECT 'dim_categories', count(*), NULL, NULL FROM $dim_categories
UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM $dim_products
UNION ALL SELECT 'dim_retailers', count(*), NULL, NULL FROM $dim_retailers
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(total), 0) FROM $raw_fact
UNION ALL
SELECT 'monthly_product_sales', count(*), coalesce(sum(total_quantity), 0)::BIGINT, coalesce(sum(total_revenue), 0)
FROM $monthly_product_sales
