SELECT dimension, member_id, count(*) AS sales_estimate
FROM (SELECT unnest(['product', 'retailer']) AS dimension, unnest([productid, retailerid]) AS member_id FROM sales_raw)
GROUP BY ALL
HAVING count(member_id) * 100 >= (SELECT count(*) FROM sales_raw)
