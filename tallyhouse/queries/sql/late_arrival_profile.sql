SELECT lag_days, count(*) AS arrivals,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT (loaded_at::DATE - date)::INT AS lag_days FROM $distinct_arrivals WHERE date <> DATE '1970-01-01')
GROUP BY lag_days
