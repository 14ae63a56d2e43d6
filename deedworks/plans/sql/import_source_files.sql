-- The typed lines of valid files.
SELECT file_name, no_ligne, f[1] AS code_service_ch, f[2] AS reference_document,
    f[3] AS art_cgi_1, f[4] AS art_cgi_2, f[5] AS art_cgi_3, f[6] AS art_cgi_4, f[7] AS art_cgi_5,
    TRY_CAST(f[8] AS INT) AS no_disposition, try_strptime(f[9], '%d/%m/%Y')::DATE AS date_mutation,
    f[10] AS nature_mutation, f[11] AS valeur_fonciere, TRY_CAST(f[12] AS INT) AS no_voie,
    f[13] AS b_t_q, f[14] AS type_de_voie, f[15] AS code_voie, f[16] AS voie, f[17] AS code_postal,
    f[18] AS commune, f[19] AS code_departement, f[20] AS code_commune, f[21] AS prefixe_de_section,
    f[22] AS section, f[23] AS no_plan, f[24] AS no_volume, f[25] AS lot_1, f[26] AS carrez_1,
    f[27] AS lot_2, f[28] AS carrez_2, f[29] AS lot_3, f[30] AS carrez_3, f[31] AS lot_4,
    f[32] AS carrez_4, f[33] AS lot_5, f[34] AS carrez_5, TRY_CAST(f[35] AS INT) AS nombre_de_lots,
    TRY_CAST(f[36] AS INT) AS code_type_local, f[37] AS type_local, f[38] AS identifiant_local,
    TRY_CAST(f[39] AS INT) AS surface_reelle_bati,
    TRY_CAST(f[40] AS INT) AS nombre_pieces_principales, f[41] AS nature_culture,
    f[42] AS nature_culture_speciale, TRY_CAST(f[43] AS INT) AS surface_terrain
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM inbox_fields)
JOIN validate_source_files USING (file_name)
WHERE valid AND no_ligne > 0
