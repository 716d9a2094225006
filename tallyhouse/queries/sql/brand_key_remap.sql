SELECT coalesce(o.brand_name, n.brand_name) AS brand_name, o.brand_id AS old_brand_id, n.brand_id AS new_brand_id,
       CASE WHEN o.brand_id IS NULL THEN 'added'
            WHEN n.brand_id IS NULL THEN 'dropped'
            WHEN o.brand_id = n.brand_id THEN 'kept'
            ELSE 'renumbered' END AS status
FROM stored_brands o FULL JOIN $dim_brands n ON o.brand_name IS NOT DISTINCT FROM n.brand_name
