WITH versions AS (
        SELECT arrival_id, saleid, coalesce(price::DECIMAL(38,4) * quantity, 0) AS amount,
               [productid::TEXT, productname, brand, category, retailerid::TEXT, retailername, channel, location,
                quantity::TEXT, price::TEXT, date::TEXT] AS fields
        FROM (FROM $distinct_arrivals UNION ALL BY NAME FROM sales_raw)),
     paired AS (
        SELECT *, lag(fields) OVER sale AS earlier, amount - coalesce(lag(amount) OVER sale, 0) AS revenue_change,
               ['productid', 'productname', 'brand', 'category', 'retailerid', 'retailername', 'channel', 'location',
                'quantity', 'price', 'date'] AS labels
        FROM versions
        WINDOW sale AS (PARTITION BY saleid ORDER BY arrival_id NULLS FIRST)),
     compared AS (
        SELECT *, [labels[i] FOR i IN range(1, 12) IF fields[i] IS DISTINCT FROM earlier[i]] AS changed FROM paired)
SELECT arrival_id, saleid AS sale_id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN len(changed) = 0 THEN 'unchanged' ELSE 'update' END AS action,
       if(action = 'update', array_to_string(changed, ','), '') AS changed_columns, revenue_change
FROM compared
WHERE arrival_id IS NOT NULL
