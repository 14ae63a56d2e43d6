-- The stream ends with the sales of all valid files.
WITH deed_lines AS (SELECT * FROM import_source_files)
SELECT * FROM {sales_with_first_lines}
