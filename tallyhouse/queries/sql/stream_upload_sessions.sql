SELECT retailerid AS retailer_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS arrivals, min(date) AS first_sale_date, max(date) AS last_sale_date
FROM $arrival_sessions
GROUP BY retailerid, session_no
