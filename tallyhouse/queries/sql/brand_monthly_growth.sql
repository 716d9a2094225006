WITH monthly AS (SELECT brand, year, month, sum(total) AS revenue FROM $valued_sales WHERE earns AND dated GROUP BY ALL)
SELECT b.*, m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
       b.revenue::DOUBLE / y.revenue AS year_ratio,
       b.revenue::DOUBLE / sum(b.revenue) OVER (PARTITION BY b.year, b.month) AS market_share
FROM monthly b
LEFT JOIN monthly m ON (m.brand IS NOT DISTINCT FROM b.brand) AND m.year * 12 + m.month + 1 = b.year * 12 + b.month
LEFT JOIN monthly y ON (y.brand IS NOT DISTINCT FROM b.brand) AND y.year + 1 = b.year AND y.month = b.month
