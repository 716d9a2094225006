WITH loaded AS $loadable_export
SELECT * FROM loaded
UNION ALL
SELECT * FROM sales_raw WHERE NOT EXISTS (FROM loaded)
