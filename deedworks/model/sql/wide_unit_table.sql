-- Units with their history.
SELECT unit_table.*, year(datemut)::INT AS anneemut, month(datemut)::INT AS moismut, nbmutjour,
    nbmutannee, datemutpre, l_idmutpre, datemutsui, l_idmutsui
FROM unit_table
JOIN unit_sale_history USING (file_name, no_ligne, datemut)
