WITH RECURSIVE
    listings AS (
        SELECT DISTINCT productid AS id,
               translate(trim(productname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title,
               translate(trim(brand, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS maker
        FROM sales_raw WHERE productid <> 0),
    links AS (
        SELECT a.id, b.id AS other FROM listings a JOIN listings b USING (title, maker)
        WHERE title NOT IN ('', 'unknown') AND maker NOT IN ('', 'unknown')),
    reached(id, other) AS (
        SELECT id, id FROM listings UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other)
SELECT id AS product_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
