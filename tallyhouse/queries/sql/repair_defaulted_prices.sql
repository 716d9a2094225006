WITH donors AS (
    FROM $valued_sales WHERE price > 0 AND productid <> 0 AND dated
    QUALIFY saleid = max(saleid) OVER (PARTITION BY productid, date))
SELECT s.saleid AS sale_id, s.productid AS product_id, d.saleid AS donor_sale_id, d.price AS repaired_price,
       d.price::DECIMAL(38,4) * s.quantity AS repaired_total
FROM (FROM sales_raw WHERE coalesce(price, 0) = 0) s
ASOF LEFT JOIN donors d ON s.productid = d.productid AND nullif(s.date, DATE '1970-01-01') >= d.date
