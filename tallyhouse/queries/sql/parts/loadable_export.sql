-- The sales of the export if their ids are a key, and else none.
WITH exported AS $exported_sales
SELECT * FROM exported WHERE (SELECT count(*) = count(DISTINCT saleid) FROM exported)
