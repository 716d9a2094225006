-- The text `records` typed, with defaults in place of what is missing or unreadable.
SELECT * REPLACE (
    coalesce(productid, 0) AS productid, coalesce(retailerid, 0) AS retailerid, coalesce(quantity, 0) AS quantity,
    coalesce(price, 0) AS price, coalesce(date, DATE '1970-01-01') AS date,
    coalesce(productname, 'Unknown') AS productname, coalesce(brand, 'Unknown') AS brand,
    coalesce(category, 'Unknown') AS category, coalesce(retailername, 'Unknown') AS retailername,
    coalesce(channel, 'Unknown') AS channel)
FROM $typed
