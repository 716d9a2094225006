-- `upstream` is everything that a table is built from, directly or not.
WITH graph(model, upstream) AS (
        VALUES ('sales_raw', []),
               ('stg_sales', ['sales_raw']),
               ('dim_brands', ['sales_raw', 'stg_sales']),
               ('dim_categories', ['sales_raw', 'stg_sales']),
               ('dim_retailers', ['sales_raw', 'stg_sales']),
               ('fact_sales', ['sales_raw', 'stg_sales']),
               ('dim_products', ['sales_raw', 'stg_sales', 'dim_brands', 'dim_categories']),
               ('monthly_product_sales', ['sales_raw', 'stg_sales', 'dim_brands', 'dim_categories', 'dim_products',
                                          'dim_retailers', 'fact_sales'])),
     sizes(model, size) AS (
        SELECT model, row_count FROM $warehouse_full_refresh UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw),
     judged AS (
        SELECT g.model, count(*) FILTER (c.model = g.model AND NOT passed)::INT AS failed,
               bool_or(c.model <> g.model AND NOT passed) AS skipped
        FROM graph g JOIN $warehouse_check_suite c ON c.model = g.model OR list_contains(upstream, c.model)
        GROUP BY ALL)
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, size) AS row_count, if(skipped, NULL, failed) AS failed_checks
FROM judged JOIN sizes USING (model)
