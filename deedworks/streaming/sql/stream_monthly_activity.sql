-- Lines and distinct transfers per department and month.
SELECT coddep, date_trunc('month', date_mutation)::DATE AS month_start, count(*) AS n_lines,
    count(DISTINCT (idpar, date_mutation)) AS n_transfers,
    count(DISTINCT (idpar, date_mutation)) FILTER (code_type_local IN (1, 2)) AS n_dwelling_transfers
FROM described_lines
WHERE coddep IS NOT NULL
GROUP BY ALL
