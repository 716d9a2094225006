SELECT row_number() OVER (ORDER BY category NULLS LAST) AS category_id, category AS category_name,
       DATE '2024-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM sales_raw
GROUP BY category
