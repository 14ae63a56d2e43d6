-- Priced sales of one house or flat.
SELECT idmutinvar, if(codtypbien = '111', 'house', 'flat') AS kind, coddep,
    left(idpar, 5) AS codinsee, idpar, idloc_reel, datemut, year(datemut)::INT AS anneemut,
    nbpprinc AS rooms, sbati AS area, sterr AS land_area, valeurfonc AS price,
    valeurfonc::DOUBLE / sbati AS price_m2
FROM building_codes
JOIN counted_units USING (idmutinvar)
JOIN sale_prices USING (idmutinvar)
JOIN sale_land_rollup USING (idmutinvar)
WHERE codtypbien IN ('111', '121') AND codtyploc IN (1, 2) AND valeurfonc > 0 AND sbati > 0
