WITH sales AS (FROM sales_raw),
     products AS (
        SELECT productid AS product_id, productname AS product_name FROM sales_raw
        QUALIFY row_number() OVER (PARTITION BY productid ORDER BY date DESC, saleid DESC) = 1),
     retailers AS (
        SELECT retailerid AS retailer_id, retailername AS retailer_name, nullif(channel, 'None') AS channel
        FROM sales_raw
        QUALIFY row_number() OVER (PARTITION BY retailerid ORDER BY date DESC, saleid DESC) = 1)
SELECT * FROM $monthly_totals
