SELECT year, month, category,
       row_number() OVER (shelf ORDER BY total_revenue DESC, product_name NULLS LAST)::INT AS position,
       product_name, total_revenue, total_revenue::DOUBLE / sum(total_revenue) OVER shelf AS revenue_share
FROM (SELECT year, month, category, productname AS product_name, sum(total) AS total_revenue
      FROM $valued_sales WHERE earns AND dated GROUP BY ALL)
WINDOW shelf AS (PARTITION BY year, month, category)
QUALIFY position <= 10
