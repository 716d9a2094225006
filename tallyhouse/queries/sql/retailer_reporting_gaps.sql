SELECT retailer_id, date + 1 AS gap_start, gap_end, (gap_end - date)::INT AS gap_days, resumed IS NULL AS is_open
FROM (SELECT retailerid AS retailer_id, date, lead(date) OVER (PARTITION BY retailerid ORDER BY date) AS resumed,
             coalesce(resumed - 1, (SELECT max(date) FROM sales_raw)) AS gap_end
      FROM (SELECT DISTINCT retailerid, date FROM $valued_sales WHERE retailerid <> 0 AND dated))
WHERE gap_end - date >= 14
