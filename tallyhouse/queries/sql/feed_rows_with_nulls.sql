SELECT * FROM sales_feed
EXCEPT ALL
SELECT * FROM sales_feed WHERE COLUMNS(*) IS NOT NULL
