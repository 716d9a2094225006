SELECT row_number() OVER (ORDER BY brand NULLS LAST) AS brand_id, brand AS brand_name,
       DATE '2024-01-01' AS start_date, NULL::DATE AS end_date, true AS is_current
FROM sales_raw
GROUP BY brand
