SELECT row_number() OVER (ORDER BY channel NULLS LAST, location NULLS LAST) AS channel_location_id, channel, location,
       min(date) FILTER (dated) AS start_date, NULL::DATE AS end_date, true AS is_current
FROM (SELECT nullif(channel, 'None') AS channel, nullif(location, 'None') AS location, date, dated FROM $valued_sales)
GROUP BY channel, location
