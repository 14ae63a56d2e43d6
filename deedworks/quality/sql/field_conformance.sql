-- Every value as text against its declared type.
WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(* EXCLUDE (no_ligne, received_at))::VARCHAR FROM deed_lines)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (file_name))))
), declared AS (
    SELECT *, TRY_CAST(regexp_extract(field_type, '^varchar\((\d+)\)$', 1) AS INT) AS width
    FROM field_dictionary
)
SELECT file_name, field_name, count(*) AS n_lines, count(*) - count(cell) AS n_null,
    count(*) FILTER (length(cell) > width OR field_type = 'numeric'
                     AND NOT regexp_full_match(cell, '-?[0-9]{1,13}([.,][0-9]{1,2})?')) AS n_bad,
    (max(length(cell)) FILTER (width IS NOT NULL))::INT AS max_length
FROM cells
JOIN declared USING (field_name)
GROUP BY ALL
