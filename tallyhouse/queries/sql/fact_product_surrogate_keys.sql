SELECT saleid AS sale_id, productid AS product_id,
       dense_rank() OVER (ORDER BY productid NULLS LAST, productname NULLS LAST, brand NULLS LAST, category NULLS LAST)
           AS product_key
FROM sales_raw
