SELECT retailerid AS retailer_id, retailername AS retailer_name, count(*) AS sales_count
FROM sales_raw
WHERE channel = 'Offline' AND coalesce(location, 'None') = 'None'
GROUP BY ALL
