WITH audit AS (
    SELECT batch_no, count(*) AS row_count, count(DISTINCT saleid) FILTER (same_id > 1) AS repeated_ids,
           count(*) FILTER (productid IS NULL OR productname IS NULL OR quantity IS NULL OR price IS NULL) AS null_rows,
           repeated_ids + null_rows = 0 AS published
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_no, saleid) AS same_id FROM $distinct_arrivals)
    GROUP BY batch_no)
SELECT *, (SELECT count(*) FROM sales_raw) + (
              SELECT count(DISTINCT saleid) FROM sales_arrivals JOIN audit earlier USING (batch_no)
              WHERE earlier.published AND earlier.batch_no <= audit.batch_no
                AND saleid NOT IN (SELECT saleid FROM sales_raw)) AS table_rows
FROM audit
