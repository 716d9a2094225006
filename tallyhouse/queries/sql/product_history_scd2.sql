WITH days AS (
        SELECT *, [productname, brand, category] AS state FROM $valued_sales WHERE productid <> 0 AND dated
        QUALIFY saleid = max(saleid) OVER (PARTITION BY productid, date)),
     starts AS (FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY productid ORDER BY date))
SELECT productid AS product_id, row_number() OVER product::INT AS version_no, productname AS product_name, brand,
       category, date AS start_date, lead(date) OVER product AS end_date, end_date IS NULL AS is_current
FROM starts
WINDOW product AS (PARTITION BY productid ORDER BY date)
