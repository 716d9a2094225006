SELECT * EXCLUDE (sale_id, total), count(*) AS sales_count, min(sale_id) AS first_sale_id,
       max(sale_id) AS last_sale_id, sum(total) - min(total) AS excess_revenue
FROM $stg_sales
GROUP BY ALL
HAVING count(*) > 1
