WITH reported(dimension, member_id, attribute, value) AS (
        SELECT 'product', productid, unnest(['productname', 'brand', 'category']),
               unnest([productname, brand, category])
        FROM sales_raw
        UNION ALL
        SELECT 'retailer', retailerid, unnest(['retailername', 'channel', 'location']),
               unnest([retailername, nullif(channel, 'None'), nullif(location, 'None')])
        FROM sales_raw),
     counted AS (SELECT *, count(*) AS sales FROM reported WHERE member_id IS NOT NULL GROUP BY ALL)
SELECT dimension, member_id, attribute, count(*) AS value_count,
       first(value ORDER BY sales DESC, value NULLS LAST) AS top_value, (sum(sales) - max(sales))::BIGINT AS other_sales
FROM counted
GROUP BY ALL
HAVING count(*) > 1
