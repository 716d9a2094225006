SELECT arrival_id, saleid AS sale_id, productid AS product_id, date AS sale_date,
       v.version_no, v.product_name, v.brand, v.category
FROM $distinct_arrivals a
LEFT JOIN $product_history_scd2 v
  ON v.product_id = a.productid AND v.start_date <= a.date AND a.date < coalesce(v.end_date, DATE 'infinity')
