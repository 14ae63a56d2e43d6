-- One row per kind of land piece of each sale parcel.
WITH pieces AS (
    SELECT *, count(*) OVER piece AS n_lines
    FROM land_lines
    WINDOW piece AS (PARTITION BY sale_parcel, land_key)
    QUALIFY seq = min(seq) OVER piece
), divisors AS (
    SELECT sale_parcel, list_reduce(list(n_lines), lambda a, b: gcd(a, b)) AS divisor
    FROM pieces
    GROUP BY sale_parcel
)
SELECT idmutinvar, no_disposition, idpar, land_key AS idsufinvar, n_lines // divisor AS nbsufidt,
    surface_terrain * (n_lines // divisor) AS sterr, nature_culture AS natcult,
    nature_culture_speciale AS natcultspe, nodcnt, sale_heads.coddep
FROM pieces
JOIN divisors USING (sale_parcel)
JOIN sale_heads USING (idmutinvar)
