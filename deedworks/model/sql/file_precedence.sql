-- File profiles, ranked: registry extracts first, then by last date and name, descending.
WITH profiles AS (
    SELECT file_name, arg_min(NOT opendata, no_ligne) AS registry, count(*) AS n_lines,
        list_sort(list_distinct(list(coddep))) AS departments, max(date_mutation) AS max_date
    FROM described_lines
    GROUP BY file_name
)
SELECT *,
    (row_number() OVER (ORDER BY registry DESC, max_date DESC, file_name DESC))::INT AS file_rank
FROM profiles
