SELECT saleid, count(*) AS batch_rows, (saleid IN (SELECT saleid FROM sales_raw)) IS TRUE AS in_target
FROM $clean_sales
GROUP BY saleid
HAVING saleid IS NULL OR count(*) > 1 OR saleid IN (SELECT saleid FROM sales_raw)
