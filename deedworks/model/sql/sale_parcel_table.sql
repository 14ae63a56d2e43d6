-- One row per parcel of each clause.
SELECT idmutinvar, no_disposition, idpar, sale_heads.coddep, datemut, anneemut, moismut,
    left(idpar, 5) AS codinsee, codcomm, prefsect, nosect, noplan
FROM (SELECT DISTINCT idmutinvar, no_disposition, idpar FROM loaded_lines)
JOIN sale_heads USING (idmutinvar)
JOIN parcel_table USING (idpar)
