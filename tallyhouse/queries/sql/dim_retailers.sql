SELECT DISTINCT retailerid AS retailer_id, retailername AS retailer_name, nullif(channel, 'None') AS channel,
       nullif(location, 'None') AS location, NULL::DATE AS end_date, true AS is_current
FROM sales_raw
