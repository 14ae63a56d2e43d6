-- The wide values of one load of stored and new lines in which the new files rank last.
WITH deed_lines AS (SELECT * FROM merged_lines),
    file_precedence AS (SELECT * FROM merged_precedence)
SELECT * FROM {wide_cells}
