-- The fact that a full build derives from the raw sales.
WITH sales AS (FROM sales_raw) SELECT DISTINCT * FROM $facts
