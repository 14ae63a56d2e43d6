-- The stream ends with the sale table of all files.
SELECT * FROM sale_table
