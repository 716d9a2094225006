WITH sales AS (
    SELECT * FROM sales_arrivals
    WHERE coalesce(date > (SELECT max(date) FROM sales_raw) - 7, true)
    QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY arrival_id DESC) = 1)
SELECT *, if(sale_id IN (SELECT saleid FROM sales_raw), 'update', 'insert') AS action FROM $staged
