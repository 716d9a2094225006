WITH c AS $corrected_sales, i AS (WITH batch AS $arrivals_past_mark FROM $upserted)
SELECT year(c.date)::INT AS year, month(c.date)::INT AS month, count(*) AS sales_count,
       count(*) FILTER (i.saleid IS NULL) AS missing_sales,
       count(i.saleid) FILTER (c IS DISTINCT FROM i) AS stale_sales,
       sum(coalesce(c.price::DECIMAL(38,4) * c.quantity, 0) - coalesce(i.price::DECIMAL(38,4) * i.quantity, 0))
           AS revenue_gap
FROM c LEFT JOIN i ON c.saleid = i.saleid
GROUP BY ALL
