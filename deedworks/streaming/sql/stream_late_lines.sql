-- Each file's lines against the latest date of the department in files that arrived before it.
WITH lines AS (
    SELECT * FROM described_lines JOIN file_arrivals USING (file_name) WHERE coddep IS NOT NULL
), frontiers AS (
    SELECT coddep, arrival,
        (SELECT max(date_mutation) FROM lines earlier
         WHERE earlier.coddep = moment.coddep AND earlier.arrival < moment.arrival) AS frontier
    FROM (SELECT DISTINCT coddep, arrival FROM lines) moment
)
SELECT file_name, coddep, frontier, count(*) AS n_lines,
    count(*) FILTER (frontier - date_mutation > 180) AS n_late, min(date_mutation) AS oldest_date
FROM lines
JOIN frontiers USING (coddep, arrival)
GROUP BY ALL
