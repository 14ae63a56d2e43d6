-- Lesser parcel ids spread between neighbours sold in the same year.
WITH RECURSIVE sold AS (
    SELECT DISTINCT idmutinvar, idpar, anneemut FROM land_table JOIN sale_heads USING (idmutinvar)
), calendars AS (
    SELECT idpar, list(DISTINCT anneemut) AS years FROM sold GROUP BY idpar
), links AS (
    SELECT anneemut, unnest([idpar_a, idpar_b]) AS idpar, unnest([idpar_b, idpar_a]) AS neighbour
    FROM (
        SELECT idpar_a, idpar_b, unnest(list_intersect(a.years, b.years)) AS anneemut
        FROM parcel_adjacency
        JOIN calendars a ON a.idpar = idpar_a
        JOIN calendars b ON b.idpar = idpar_b
    )
), labelled (anneemut, idpar, stretch_id) USING KEY (anneemut, idpar) AS (
    SELECT DISTINCT anneemut, idpar, idpar FROM links
    UNION ALL
    SELECT known.anneemut, known.idpar, min(changed.stretch_id)
    FROM labelled changed
    JOIN links USING (anneemut, idpar)
    JOIN recurring.labelled known ON known.anneemut = links.anneemut AND known.idpar = neighbour
    WHERE changed.stretch_id < known.stretch_id
    GROUP BY ALL
), measured AS (
    SELECT labelled.*, sum(area) OVER (PARTITION BY anneemut, stretch_id) AS area
    FROM labelled
    JOIN parcel_geometry USING (idpar)
)
SELECT anneemut, stretch_id, count(DISTINCT idpar) AS n_parcels,
    count(DISTINCT idmutinvar) AS n_sales, max(area) AS area
FROM measured
JOIN sold USING (anneemut, idpar)
GROUP BY ALL
HAVING n_sales > 1
