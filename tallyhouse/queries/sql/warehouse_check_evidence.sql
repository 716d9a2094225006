-- `checks` lists, for each row of each table, the checks that it offends as `column.check`, and nulls.
WITH checked AS (
    SELECT 'sales_raw' AS model, saleid AS row_id,
           [if(productid IS NULL, 'productid.not_null', NULL), if(productname IS NULL, 'productname.not_null', NULL),
            if(quantity IS NULL, 'quantity.not_null', NULL), if(price IS NULL, 'price.not_null', NULL)] AS checks
    FROM sales_raw
    UNION ALL BY NAME
    SELECT 'stg_sales' AS model, sale_id AS row_id,
           [if(product_id IS NULL, 'product_id.not_null', NULL),
            if(product_name IS NULL, 'product_name.not_null', NULL)] AS checks
    FROM $stg_sales
    UNION ALL BY NAME
    SELECT 'fact_sales' AS model, sale_id AS row_id,
           [if(product_id IS NULL, 'product_id.not_null', NULL), if(retailer_id IS NULL, 'retailer_id.not_null', NULL),
            if(price IS NULL, 'price.not_null', NULL), if(quantity IS NULL, 'quantity.not_null', NULL)] AS checks
    FROM $raw_fact
    UNION ALL BY NAME
    SELECT 'dim_brands' AS model, brand_id AS row_id, ['brand_name.not_null'] AS checks
    FROM $dim_brands WHERE brand_name IS NULL
    UNION ALL BY NAME
    SELECT 'dim_categories' AS model, category_id AS row_id, ['category_name.not_null'] AS checks
    FROM $dim_categories WHERE category_name IS NULL
    UNION ALL BY NAME
    SELECT 'dim_products' AS model, product_id AS row_id, product_name AS member_name, brand_id, category_id,
           [if(count(product_id) OVER (PARTITION BY product_id) > 1, 'product_id.unique', NULL),
            if(product_id IS NULL, 'product_id.not_null', NULL),
            if(product_name IS NULL, 'product_name.not_null', NULL), if(brand_id IS NULL, 'brand_id.not_null', NULL),
            if(category_id IS NULL, 'category_id.not_null', NULL)] AS checks
    FROM $dim_products
    UNION ALL BY NAME
    SELECT 'dim_retailers' AS model, retailer_id AS row_id, retailer_name AS member_name, channel, location,
           [if(count(retailer_id) OVER (PARTITION BY retailer_id) > 1, 'retailer_id.unique', NULL),
            if(retailer_id IS NULL, 'retailer_id.not_null', NULL),
            if(retailer_name IS NULL, 'retailer_name.not_null', NULL),
            if(channel IN ('Online', 'Offline'), NULL, 'channel.allowed_channels'),
            if(channel = 'Offline' AND location IS NULL, 'location.not_null_offline', NULL)] AS checks
    FROM $dim_retailers)
SELECT model, split_part(offended, '.', 1) AS column_name, split_part(offended, '.', 2) AS check_name, row_id,
       member_name, brand_id, category_id, channel, location
FROM (SELECT *, unnest(checks) AS offended FROM checked)
WHERE offended IS NOT NULL
