SELECT year, month, category, count(*) FILTER (total < 0) AS return_count,
       sum(greatest(total, 0)) AS gross_revenue, sum(greatest(-total, 0)) AS returned_revenue,
       sum(total) AS net_revenue, returned_revenue::DOUBLE / nullif(gross_revenue, 0) AS return_rate
FROM $valued_sales
WHERE price > 0 AND quantity <> 0
GROUP BY year, month, category
