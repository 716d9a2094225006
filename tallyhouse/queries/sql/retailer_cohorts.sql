WITH sales AS (
        SELECT *, date_trunc('month', min(date) OVER (PARTITION BY retailerid))::DATE AS cohort_month
        FROM $valued_sales WHERE earns AND dated AND retailerid <> 0),
     cohorts AS (SELECT cohort_month, count(DISTINCT retailerid) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
       count(DISTINCT retailerid) AS active_retailers, cohort_size, sum(total) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY ALL
