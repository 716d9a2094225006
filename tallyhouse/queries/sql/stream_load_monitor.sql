SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS arrivals,
       count(*) FILTER (productid IS NULL OR productname IS NULL OR quantity IS NULL OR price IS NULL) AS null_rows,
       count(*) FILTER ((channel IN ('Online', 'Offline')) IS NOT TRUE) AS bad_channel_rows,
       count(*) FILTER (channel = 'Offline' AND coalesce(location, 'None') = 'None') AS unlocated_rows,
       count(*) FILTER (date = DATE '1970-01-01') AS undated_rows
FROM $distinct_arrivals
GROUP BY ALL
