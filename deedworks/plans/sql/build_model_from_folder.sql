-- The complete model of the newly delivered lines.
WITH deed_lines AS (SELECT * FROM import_source_files)
SELECT * FROM {complete_sales}
