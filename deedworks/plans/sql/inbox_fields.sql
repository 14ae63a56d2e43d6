-- The data lines of delivered files, split into fields and checked.
WITH numbered AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) - 1 AS no_ligne,
        [CASE WHEN starts_with(raw, '"')
              THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                   || regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 2)
              ELSE raw END
         FOR raw IN regexp_extract_all('|' || line_text, '\|("(?:[^"]|"")*"?[^|]*|[^|]*)', 1)] AS fields
    FROM inbox_lines
    WHERE file_name LIKE '%.txt'
)
SELECT *,
    CASE
        WHEN no_ligne = 0 THEN NULL
        WHEN len(fields) <> 43 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[9], '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR fields[9] LIKE '%0000'
            OR try_strptime(fields[9], '%d/%m/%Y') IS NULL THEN 'bad_date'
        WHEN NOT list_bool_and([regexp_full_match(fields[place], '(-?[0-9]{1,9})?')
                                FOR place IN [8, 12, 35, 36, 39, 40, 43]]) THEN 'bad_integer'
    END AS fault
FROM numbered
