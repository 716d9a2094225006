SELECT * FROM stored_categories
UNION ALL
SELECT (SELECT coalesce(max(category_id), 0) FROM stored_categories) + row_number() OVER (ORDER BY category), category,
       DATE '2024-03-11', NULL, true
FROM sales_arrivals ANTI JOIN stored_categories ON category = category_name
WHERE category IS NOT NULL
GROUP BY category
