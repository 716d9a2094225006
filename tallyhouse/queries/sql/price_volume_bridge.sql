-- The volume effect is divided in whole ten-thousandths, so that it is rounded only once.
WITH yearly AS (
        SELECT productid AS product_id, year, sum(quantity) AS units, sum(total) AS revenue
        FROM $valued_sales WHERE earns AND dated AND productid <> 0 GROUP BY ALL),
     paired AS (
        SELECT y.product_id, y.year, y.revenue, p.revenue AS previous_revenue, p.units AS divisor,
               (y.units - p.units) * (p.revenue * 10000)::HUGEINT AS dividend
        FROM yearly y JOIN yearly p ON p.product_id = y.product_id AND p.year + 1 = y.year)
SELECT product_id, year, revenue, previous_revenue,
       (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(38,0) * 0.0001 AS volume_effect,
       revenue - previous_revenue - volume_effect AS price_effect
FROM paired
