-- The main columns of each measured, typed and located sale.
SELECT idmutinvar, idopendata, coddep, datemut, libnatmut, valeurfonc, nbdispo, nblot, vefa,
    l_codinsee, nbpar, nbparmut, nbvolmut, sterr, nblocmut, sbati, codtypbien, libtypbien, n_points,
    n_outlines
FROM wide_sales
JOIN complement_model USING (idmutinvar, coddep)
