SELECT product_id, revenue, row_number() OVER best AS position, sum(revenue) OVER best AS cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT productid AS product_id, sum(total) AS revenue
      FROM $valued_sales WHERE earns AND productid <> 0 GROUP BY ALL)
WINDOW best AS (ORDER BY revenue DESC, product_id)
