WITH daily AS (SELECT date, count(*) AS sales FROM $valued_sales WHERE dated GROUP BY date),
     calendar AS (
        SELECT date, coalesce(sales, 0) AS sales
        FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily)
        LEFT JOIN daily USING (date)),
     usual AS (
        SELECT sale_date, sales_count,
               if(sales_count > 0, -quantile_disc(-sales, 0.5), quantile_disc(sales, 0.5)) AS usual_count
        FROM (SELECT date AS sale_date, sales AS sales_count,
                     date + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS neighbour
              FROM calendar)
        LEFT JOIN calendar ON date = neighbour
        GROUP BY sale_date, sales_count)
SELECT *, CASE WHEN sales_count * 2 <= usual_count THEN 'low'
               WHEN sales_count >= usual_count * 2 THEN 'high'
               WHEN usual_count IS NOT NULL THEN 'usual' END AS volume
FROM usual
WHERE sales_count > 0 OR usual_count > 0
