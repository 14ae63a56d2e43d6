-- Each sale counts in its year and first commune.
SELECT l_codinsee[1] AS codinsee, anneemut, count(*) AS n_sales, count(valeurfonc) AS n_priced,
    sum(valeurfonc)::DECIMAL(28, 2) AS total_price, median(valeurfonc::DOUBLE) AS median_price,
    sum(nblocmai)::BIGINT AS n_houses, sum(nblocapt)::BIGINT AS n_flats,
    sum(sbati)::BIGINT AS built_area, sum(sterr)::BIGINT AS land_area
FROM sale_heads
JOIN sale_prices USING (idmutinvar)
JOIN sale_parcel_rollup USING (idmutinvar)
JOIN sale_unit_rollup USING (idmutinvar)
JOIN sale_land_rollup USING (idmutinvar)
GROUP BY ALL
