-- The raw sales after an upsert of the arrivals in `batch`.
SELECT * FROM sales_raw WHERE saleid NOT IN (SELECT saleid FROM batch)
UNION ALL
SELECT * EXCLUDE (arrival_id, batch_no, loaded_at) FROM batch
