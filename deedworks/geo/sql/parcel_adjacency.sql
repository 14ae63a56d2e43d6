-- Parcels with a common segment.
WITH segments AS (
    SELECT DISTINCT idpar, srid, list_sort([[x1, y1], [x2, y2]]) AS ends,
        sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS metres
    FROM outline_edges
    WHERE x1 <> x2 OR y1 <> y2
)
SELECT a.idpar AS idpar_a, b.idpar AS idpar_b, count(*) AS n_segments,
    sum(a.metres) AS shared_length
FROM segments a
JOIN segments b USING (srid, ends)
WHERE a.idpar < b.idpar
GROUP BY ALL
