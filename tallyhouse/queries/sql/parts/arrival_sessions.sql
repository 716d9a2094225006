-- Each arrival that names a retailer, with the number of the upload session that it belongs to.
SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY retailerid ORDER BY loaded_at) AS session_no
FROM (SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY retailerid ORDER BY loaded_at) AS pause
      FROM $distinct_arrivals WHERE retailerid IS NOT NULL)
