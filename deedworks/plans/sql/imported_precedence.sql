-- The ranks of the newly delivered files among themselves.
WITH deed_lines AS (SELECT * FROM import_source_files)
SELECT * FROM {file_precedence}
