-- Stored and newly delivered lines together.
SELECT * REPLACE ('stored/' || file_name AS file_name) FROM deed_lines
UNION ALL BY NAME
SELECT * REPLACE ('new/' || file_name AS file_name) FROM import_source_files
