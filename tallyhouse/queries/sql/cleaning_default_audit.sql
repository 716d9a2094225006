WITH records AS (FROM sales_feed),
     fields AS (
        SELECT delivery_id,
               unnest(['productid', 'productname', 'brand', 'category', 'retailerid', 'retailername', 'channel',
                       'quantity', 'price', 'date']) AS column_name,
               unnest([r.productid, r.productname, r.brand, r.category, r.retailerid, r.retailername, r.channel,
                       r.quantity, r.price, r.date]) AS delivered,
               unnest([t.productid::TEXT, t.productname, t.brand, t.category, t.retailerid::TEXT, t.retailername,
                       t.channel, t.quantity::TEXT, t.price::TEXT, t.date::TEXT]) AS understood
        FROM records r JOIN $typed t USING (delivery_id, line_no))
SELECT delivery_id, column_name, count(*) FILTER (coalesce(delivered, '') = '') AS missing_values,
       count(*) FILTER (delivered <> '' AND understood IS NULL) AS unreadable_values, count(*) AS row_count
FROM fields
GROUP BY delivery_id, column_name
HAVING missing_values + unreadable_values > 0
