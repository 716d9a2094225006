SELECT category, count(*) AS sales_count, count(DISTINCT productid) AS product_count,
       if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM (SELECT category, productid, price > min(price) OVER product AS varies,
             ln(price) - avg(ln(price)) OVER product AS x, ln(quantity) - avg(ln(quantity)) OVER product AS y
      FROM $valued_sales WHERE earns AND productid <> 0
      WINDOW product AS (PARTITION BY category, productid))
GROUP BY category
