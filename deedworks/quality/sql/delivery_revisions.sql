-- Each version's set of line contents against the previous version's.
WITH versions AS (
    SELECT code_service_ch || '_' || reference_document AS idmutinvar, file_name,
        count(*) AS n_lines, min(received_at) AS arrival, list(DISTINCT content) AS contents
    FROM (
        SELECT *,
            dense_rank() OVER (ORDER BY date_mutation, no_disposition, idpar, price, unit_key,
                               land_key) AS content
        FROM described_lines
        WHERE NOT opendata
    )
    GROUP BY ALL
), paired AS (
    SELECT *, (row_number() OVER deed)::INT AS version, coalesce(lag(contents) OVER deed, []) AS earlier
    FROM versions
    WINDOW deed AS (PARTITION BY idmutinvar ORDER BY arrival, file_name)
)
SELECT idmutinvar, version, file_name, n_lines,
    len(contents) - len(list_intersect(contents, earlier)) AS n_added,
    len(earlier) - len(list_intersect(contents, earlier)) AS n_removed,
    CASE WHEN version = 1 THEN 'first'
         WHEN n_added = 0 AND n_removed = 0 THEN 'same'
         ELSE 'revised' END AS change
FROM paired
