WITH sales AS (FROM sales_raw UNION ALL BY NAME FROM sales_arrivals) SELECT DISTINCT * FROM $facts
