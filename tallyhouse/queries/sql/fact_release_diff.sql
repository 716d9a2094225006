WITH earlier AS $raw_fact, later AS $fact_upsert_by_sale_id
SELECT *, 1::BIGINT AS row_change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, -1 FROM (FROM earlier EXCEPT FROM later)
