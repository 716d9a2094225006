SELECT year, month, category, channel, grouping(category) = 1 AS all_categories, grouping(channel) = 1 AS all_channels,
       count(*) AS sales_count, sum(quantity)::BIGINT AS total_quantity, sum(total) AS total_revenue,
       count(DISTINCT productid) AS product_count
FROM (SELECT * REPLACE (nullif(channel, 'None') AS channel) FROM $valued_sales WHERE earns)
GROUP BY year, month, CUBE (category, channel)
