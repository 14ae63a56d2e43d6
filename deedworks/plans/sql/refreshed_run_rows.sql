-- The model rows of the newly delivered lines on their own; a prefix keeps their files apart from stored ones.
WITH deed_lines AS (SELECT * REPLACE ('new/' || file_name AS file_name) FROM import_source_files)
SELECT * FROM {model_rows}
