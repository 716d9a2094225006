WITH fact AS (
        SELECT year, month, coalesce(sum(total), 0) AS fact_revenue,
               coalesce(sum(total) FILTER (NOT earns), 0) AS filtered_revenue,
               coalesce(sum(total) FILTER (earns AND (productid IS NULL OR retailerid IS NULL)), 0) AS unmatched_revenue
        FROM $valued_sales
        GROUP BY ALL),
     reported AS (SELECT year, month, sum(total_revenue) AS revenue FROM $monthly_product_sales GROUP BY ALL)
SELECT fact.*, coalesce(revenue, 0) - fact_revenue + filtered_revenue + unmatched_revenue AS overcounted_revenue,
       coalesce(revenue, 0) AS reported_revenue
FROM fact LEFT JOIN reported USING (year, month)
