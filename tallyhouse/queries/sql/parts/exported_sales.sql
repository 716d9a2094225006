-- The distinct cleaned sales of the export.
WITH records AS $csv_scan SELECT DISTINCT * EXCLUDE (file_name) FROM $cleaned
