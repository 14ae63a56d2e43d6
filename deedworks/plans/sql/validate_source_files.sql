-- One verdict per file.
SELECT file_name, count(*) - 1 AS n_lines, count(fault) AS n_bad,
    min(no_ligne) FILTER (fault IS NOT NULL) AS first_bad_line, arg_min(fault, no_ligne) AS reason,
    count(fault) = 0 AS valid
FROM inbox_fields
GROUP BY file_name
