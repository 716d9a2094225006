WITH withdrawn AS (FROM $latest_arrivals WHERE batch_no = 7),
     others AS (FROM sales_arrivals WHERE batch_no <> 7),
     surviving AS (WITH sales_arrivals AS (FROM others) FROM $corrected_sales)
SELECT w.saleid AS sale_id, if(s.saleid IS NULL, 'deleted', 'restored') AS action, s.date AS sale_date,
       s.productid AS product_id, s.retailerid AS retailer_id, s.price, s.quantity,
       coalesce(s.price::DECIMAL(38,4) * s.quantity, 0) - coalesce(w.price::DECIMAL(38,4) * w.quantity, 0)
           AS revenue_change
FROM withdrawn w LEFT JOIN surviving s ON s.saleid = w.saleid
