WITH stg AS $stg_sales, brands AS $dim_brands, categories AS $dim_categories, dim_products AS $dim_products,
     dim_retailers AS $dim_retailers, fact AS $raw_fact, monthly AS $monthly_product_sales,
     keys(model, column_name, key_values) AS (
        SELECT 'sales_raw', 'saleid', list(saleid) FROM sales_raw
        UNION ALL SELECT 'stg_sales', 'sale_id', list(sale_id) FROM stg
        UNION ALL SELECT 'dim_brands', 'brand_id', list(brand_id) FROM brands
        UNION ALL SELECT 'dim_categories', 'category_id', list(category_id) FROM categories
        UNION ALL SELECT 'dim_products', 'product_id', list(product_id) FROM dim_products
        UNION ALL SELECT 'dim_retailers', 'retailer_id', list(retailer_id) FROM dim_retailers
        UNION ALL SELECT 'fact_sales', 'sale_id', list(sale_id) FROM fact),
     required(model, row_count, column_names, filled) AS (
        SELECT 'sales_raw', count(*), ['saleid', 'productid', 'productname', 'quantity', 'price', 'date'],
               [count(saleid), count(productid), count(productname), count(quantity), count(price), count(date)]
        FROM sales_raw
        UNION ALL
        SELECT 'stg_sales', count(*), ['sale_id', 'sale_date', 'product_id', 'product_name'],
               [count(sale_id), count(sale_date), count(product_id), count(product_name)]
        FROM stg
        UNION ALL
        SELECT 'dim_brands', count(*), ['brand_id', 'brand_name'], [count(brand_id), count(brand_name)]
        FROM brands
        UNION ALL
        SELECT 'dim_categories', count(*), ['category_id', 'category_name'], [count(category_id), count(category_name)]
        FROM categories
        UNION ALL
        SELECT 'dim_products', count(*), ['product_id', 'product_name', 'brand_id', 'category_id'],
               [count(product_id), count(product_name), count(brand_id), count(category_id)]
        FROM dim_products
        UNION ALL
        SELECT 'dim_retailers', count(*), ['retailer_id', 'retailer_name'], [count(retailer_id), count(retailer_name)]
        FROM dim_retailers
        UNION ALL
        SELECT 'fact_sales', count(*), ['sale_id', 'sale_date', 'product_id', 'retailer_id', 'price', 'quantity'],
               [count(sale_id), count(sale_date), count(product_id), count(retailer_id), count(price), count(quantity)]
        FROM fact
        UNION ALL
        SELECT 'monthly_product_sales', count(*), ['year', 'month'], [count(year), count(month)]
        FROM monthly),
     checks(model, column_name, check_name, failures) AS (
        SELECT model, column_name, 'unique',
               coalesce(len([n FOR n IN map_values(list_histogram(key_values)) IF n > 1]), 0)
        FROM keys
        UNION ALL
        SELECT model, unnest(column_names), 'not_null', row_count - unnest(filled) FROM required
        UNION ALL
        SELECT 'dim_retailers', 'channel', 'allowed_channels', count(DISTINCT [channel])
        FROM dim_retailers WHERE (channel IN ('Online', 'Offline')) IS NOT TRUE
        UNION ALL
        SELECT 'dim_retailers', 'location', 'not_null_offline', count(*)
        FROM dim_retailers WHERE channel = 'Offline' AND location IS NULL)
SELECT *, failures = 0 AS passed FROM checks
