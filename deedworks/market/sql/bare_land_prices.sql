-- Prices per square metre of priced sales of land.
SELECT coddep, anneemut, codtypbien, count(*) AS n_sales, sum(sterr)::BIGINT AS total_area,
    sum(valeurfonc)::DECIMAL(28, 2) AS total_price,
    sum(valeurfonc)::DOUBLE / sum(sterr) AS mean_price_m2,
    median(valeurfonc::DOUBLE / sterr) AS median_price_m2
FROM land_sale_types
JOIN sale_heads USING (idmutinvar)
JOIN sale_prices USING (idmutinvar)
JOIN sale_land_rollup USING (idmutinvar)
WHERE valeurfonc > 0 AND sterr > 0
GROUP BY ALL
