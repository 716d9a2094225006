WITH loaded AS $ingest_day_append,
     monthly AS (WITH sales_raw AS (FROM loaded) FROM $monthly_product_sales),
     amounts AS (
        SELECT unnest(['productid', 'retailerid', 'date', 'product_id', 'retailer_id', 'sale_date']) AS column_name,
               unnest(repeat([productid = 300, retailerid = 127, date = DATE '2024-02-24'], 2)) AS matches,
               quantity, price::DECIMAL(38,4) * quantity AS total
        FROM loaded
        UNION ALL
        SELECT unnest(['month', 'product_name', 'retailer_name', 'channel']),
               unnest([month = 2, product_name = 'Spare Kit', retailer_name = 'Pop-up Stall', channel = 'Online']),
               total_quantity, total_revenue
        FROM monthly),
     lookups(model, column_name) AS (
        SELECT 'sales_raw', unnest(['productid', 'retailerid', 'date'])
        UNION ALL SELECT 'fact_sales', unnest(['product_id', 'retailer_id', 'sale_date'])
        UNION ALL SELECT 'monthly_product_sales', unnest(['month', 'product_name', 'retailer_name', 'channel']))
SELECT model, column_name, count(matches) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(total), 0) AS total_revenue
FROM lookups LEFT JOIN (FROM amounts WHERE matches) USING (column_name)
GROUP BY ALL
