WITH sales AS (FROM sales_raw), products AS $dim_products, retailers AS $dim_retailers SELECT * FROM $monthly_totals
