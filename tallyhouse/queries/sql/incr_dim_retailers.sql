WITH sales_raw AS (
    FROM sales_arrivals ANTI JOIN stored_retailers ON retailerid = retailer_id WHERE retailerid IS NOT NULL)
SELECT * FROM stored_retailers
UNION ALL
SELECT * FROM $dim_retailers
