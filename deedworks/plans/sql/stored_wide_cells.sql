-- The wide values before a merge.
WITH deed_lines AS (SELECT * FROM merged_lines WHERE file_name LIKE 'stored/%')
SELECT * FROM {wide_cells}
