WITH batch AS (SELECT DISTINCT * EXCLUDE (delivery_id, line_no) FROM $clean_sales WHERE date = DATE '2024-02-24'),
     joined AS (FROM sales_raw UNION ALL FROM batch)
SELECT * FROM sales_raw
UNION ALL
SELECT * FROM batch WHERE (SELECT count(*) = count(DISTINCT saleid) FROM joined)
