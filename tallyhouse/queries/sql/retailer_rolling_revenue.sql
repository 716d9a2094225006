WITH daily AS (
    SELECT retailerid AS retailer_id, date AS sale_date, sum(total) AS revenue
    FROM $valued_sales WHERE earns AND dated GROUP BY ALL)
SELECT d.retailer_id, d.sale_date, d.revenue,
       sum(e.revenue) FILTER (e.sale_date > d.sale_date - 7) AS revenue_7d,
       sum(e.revenue) FILTER (e.sale_date > d.sale_date - 28) AS revenue_28d,
       sum(e.revenue) FILTER (e.sale_date >= date_trunc('month', d.sale_date)) AS revenue_month_to_date
FROM daily d JOIN daily e ON e.retailer_id = d.retailer_id AND e.sale_date BETWEEN d.sale_date - 31 AND d.sale_date
GROUP BY ALL
