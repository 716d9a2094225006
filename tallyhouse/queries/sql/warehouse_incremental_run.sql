WITH batch AS $arrivals_past_mark,
     touched(year, month) AS (
        SELECT year(date), month(date) FROM batch
        UNION SELECT year(date), month(date) FROM sales_raw SEMI JOIN batch USING (saleid)),
     stored AS (WITH sales AS (FROM sales_raw) FROM $totals_by_stored_names),
     recomputed AS (
        WITH sales AS $upserted,
             products AS (WITH sales_arrivals AS (FROM batch) FROM $incr_dim_products),
             retailers AS (WITH sales_arrivals AS (FROM batch) FROM $incr_dim_retailers)
        FROM $monthly_totals)
SELECT * FROM stored ANTI JOIN touched USING (year, month)
UNION ALL
SELECT * FROM recomputed SEMI JOIN touched USING (year, month)
