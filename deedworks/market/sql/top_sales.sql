-- The ten dearest sales per department and year.
SELECT coddep, anneemut,
    (row_number() OVER (PARTITION BY coddep, anneemut ORDER BY valeurfonc DESC, idmutinvar))::INT
        AS place,
    idmutinvar, valeurfonc, nbpar, nblocmut,
    valeurfonc::DOUBLE / (sum(valeurfonc) OVER (PARTITION BY coddep, anneemut))::DOUBLE
        AS turnover_share
FROM sale_heads
JOIN sale_prices USING (idmutinvar)
JOIN sale_parcel_rollup USING (idmutinvar)
JOIN sale_unit_rollup USING (idmutinvar)
WHERE valeurfonc > 0
QUALIFY place <= 10
