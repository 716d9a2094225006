SELECT product_id, count(*) AS demand_days,
       list_reduce(list(size ORDER BY date), lambda level, x: 0.9 * level + 0.1 * x) AS smoothed_size,
       list_reduce(list(gap ORDER BY date) FILTER (gap IS NOT NULL), lambda level, x: 0.9 * level + 0.1 * x)
           AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_rate
FROM (SELECT productid AS product_id, date, sum(quantity)::DOUBLE AS size,
             (date - lag(date) OVER (PARTITION BY productid ORDER BY date))::DOUBLE AS gap
      FROM $valued_sales WHERE earns AND dated AND productid <> 0 GROUP BY productid, date)
GROUP BY product_id
