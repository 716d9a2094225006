SELECT dimension, member_id, count(*) AS sales_count, coalesce(sum(total) FILTER (earns), 0) AS lost_revenue
FROM (SELECT 'product' AS dimension, productid AS member_id, total, earns
      FROM $valued_sales ANTI JOIN stored_products ON productid = product_id
      UNION ALL
      SELECT 'retailer', retailerid, total, earns
      FROM $valued_sales ANTI JOIN stored_retailers ON retailerid = retailer_id)
GROUP BY ALL
