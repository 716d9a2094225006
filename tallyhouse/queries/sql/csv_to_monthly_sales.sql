WITH sales_raw AS $loadable_export
SELECT * FROM $monthly_product_sales WHERE (SELECT bool_and(passed) FROM $warehouse_check_suite)
