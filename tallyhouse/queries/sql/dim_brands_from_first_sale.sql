SELECT row_number() OVER (ORDER BY brand NULLS LAST) AS brand_id, brand AS brand_name,
       min(date) FILTER (dated) AS start_date, NULL::DATE AS end_date, true AS is_current
FROM $valued_sales
GROUP BY brand
