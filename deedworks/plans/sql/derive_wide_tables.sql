-- What widening stores for each sale.
SELECT * FROM wide_sales
