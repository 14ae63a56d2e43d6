-- Each sale under each of its communes.
SELECT codinsee, idmutinvar, datemut, libnatmut, valeurfonc, codtypbien,
    [idpar FOR idpar IN l_idpar IF starts_with(idpar, codinsee)] AS parcels,
    len(l_codinsee) > 1 AS shared
FROM (SELECT *, unnest(l_codinsee) AS codinsee FROM wide_sales)
JOIN sale_types USING (idmutinvar)
