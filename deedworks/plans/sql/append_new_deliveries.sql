-- One load of stored and new lines in which the new files rank last.
WITH deed_lines AS (SELECT * FROM merged_lines),
    file_precedence AS (SELECT * FROM merged_precedence)
SELECT * EXCLUDE (first_file, last_file),
    CASE WHEN first_file LIKE 'stored/%' THEN 'stored'
         WHEN last_file LIKE 'new/%' THEN 'new'
         ELSE 'revisited' END AS status
FROM {sale_origins}
