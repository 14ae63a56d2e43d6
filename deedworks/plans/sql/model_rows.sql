-- Every row of the twelve tables with its key, and the keys of its parents; a key starts with its table.
WITH named_units AS (
    SELECT file_name AS unit_file, no_ligne AS unit_ligne, idmutinvar, no_disposition, idpar, coddep,
        coalesce(idloc_reel, file_name || ':' || no_ligne) AS unit
    FROM unit_table
), unit_names AS (
    SELECT unit_file, unit_ligne, unit FROM named_units
), all_rows AS (
    SELECT 'mutation' AS table_name, coddep, idmutinvar, codtypbien AS code
    FROM sale_table JOIN sale_types USING (idmutinvar)
    UNION ALL BY NAME
    SELECT 'mutation_article_cgi' AS table_name, coddep, idmutinvar, artcgi AS code, [artcgi] AS detail
    FROM sale_article_table
    UNION ALL BY NAME SELECT 'disposition' AS table_name, * FROM disposition_table
    UNION ALL BY NAME SELECT 'parcelle' AS table_name, * FROM parcel_table
    UNION ALL BY NAME SELECT 'disposition_parcelle' AS table_name, * FROM sale_parcel_table
    UNION ALL BY NAME SELECT 'adresse' AS table_name, * FROM address_table
    UNION ALL BY NAME SELECT 'local' AS table_name, * FROM named_units
    UNION ALL BY NAME SELECT 'volume' AS table_name, *, [novolume] AS detail FROM volume_table
    UNION ALL BY NAME SELECT 'suf' AS table_name, *, [idsufinvar] AS detail FROM land_table
    UNION ALL BY NAME
    SELECT 'lot' AS table_name, *, [nolot, scarrez::VARCHAR] AS detail
    FROM lot_table LEFT JOIN unit_names USING (unit_file, unit_ligne)
    UNION ALL BY NAME
    SELECT if(kind = 'unit', 'adresse_local', 'adresse_dispoparc') AS table_name, *
    FROM address_links LEFT JOIN unit_names USING (unit_file, unit_ligne)
)
SELECT table_name, coddep, code, coalesce(idmutinvar, idpar, idadrinvar) AS owner,
    no_disposition::VARCHAR AS clause,
    list_concat([table_name, idmutinvar, clause, idpar, unit, idadrinvar], coalesce(detail, [])) AS row_key,
    [
        if(table_name NOT IN ('mutation', 'parcelle', 'adresse'),
            ['mutation', idmutinvar, NULL, NULL, NULL, NULL], NULL),
        if(table_name = 'disposition_parcelle', ['disposition', idmutinvar, clause, NULL, NULL, NULL], NULL),
        if(table_name = 'disposition_parcelle', ['parcelle', NULL, NULL, idpar, NULL, NULL], NULL),
        if(table_name IN ('local', 'volume', 'suf', 'lot', 'adresse_dispoparc'),
            ['disposition_parcelle', idmutinvar, clause, idpar, NULL, NULL], NULL),
        if(table_name != 'local' AND unit IS NOT NULL, ['local', idmutinvar, clause, idpar, unit, NULL], NULL),
        if(table_name != 'adresse' AND idadrinvar IS NOT NULL, ['adresse', NULL, NULL, NULL, NULL, idadrinvar], NULL)
    ] AS parents
FROM all_rows
