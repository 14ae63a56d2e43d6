-- The history links of the newly delivered lines on their own.
WITH deed_lines AS (SELECT * FROM import_source_files)
SELECT * FROM {history_links}
