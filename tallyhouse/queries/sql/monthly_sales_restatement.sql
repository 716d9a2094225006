WITH o AS (WITH sales AS (FROM sales_raw) FROM $totals_by_stored_names),
     n AS (WITH sales AS $corrected_sales FROM $totals_by_stored_names)
SELECT coalesce(n.year, o.year) AS year, coalesce(n.month, o.month) AS month,
       coalesce(n.product_name, o.product_name) AS product_name,
       coalesce(n.retailer_name, o.retailer_name) AS retailer_name, coalesce(n.channel, o.channel) AS channel,
       n.total_quantity, n.total_revenue,
       CASE WHEN o.year IS NULL THEN 'insert' WHEN n.year IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(n.total_revenue, 0) - coalesce(o.total_revenue, 0) AS revenue_change
FROM o FULL JOIN n
  ON o.year = n.year AND o.month = n.month AND (o.product_name IS NOT DISTINCT FROM n.product_name)
 AND (o.retailer_name IS NOT DISTINCT FROM n.retailer_name) AND (o.channel IS NOT DISTINCT FROM n.channel)
WHERE (o.total_quantity IS DISTINCT FROM n.total_quantity) OR (o.total_revenue IS DISTINCT FROM n.total_revenue)
