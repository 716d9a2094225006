SELECT * FROM sales_raw WHERE date BETWEEN DATE '2023-02-24' AND DATE '2023-04-10'
