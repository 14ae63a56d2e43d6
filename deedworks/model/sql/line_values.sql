-- Numbers, period, comparison keys and land class of each line.
WITH parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(raw, '-?[0-9]{1,13}([.,][0-9]{1,2})?')
              THEN TRY_CAST(replace(raw, ',', '.') AS DECIMAL(18, 2)) END
         FOR raw IN [valeur_fonciere, carrez_1, carrez_2, carrez_3, carrez_4, carrez_5]] AS numbers
    FROM deed_lines
)
SELECT file_name, no_ligne, numbers[1] AS price, numbers[2] AS area_1, numbers[3] AS area_2,
    numbers[4] AS area_3, numbers[5] AS area_4, numbers[6] AS area_5,
    year(date_mutation)::INT AS anneemut, month(date_mutation)::INT AS moismut,
    code_service_ch IS NULL OR reference_document IS NULL AS opendata,
    concat(no_voie, '$', b_t_q, '$', code_voie, '$', type_de_voie, '$', voie, '$', code_postal, '$',
           commune) AS address_key,
    concat(nature_culture, '$', nature_culture_speciale, '$', surface_terrain) AS land_key,
    concat(code_type_local, '$', surface_reelle_bati, '$', nombre_pieces_principales) AS unit_key,
    coalesce(
        CASE left(nature_culture, 1)
            WHEN 'T' THEN 1 WHEN 'P' THEN 2 WHEN 'B' THEN 5 WHEN 'L' THEN 6 END,
        CASE nature_culture
            WHEN 'VE' THEN 3 WHEN 'VI' THEN 4 WHEN 'CA' THEN 7 WHEN 'E' THEN 8 WHEN 'J' THEN 9
            WHEN 'AB' THEN 10 WHEN 'AG' THEN 11 WHEN 'CH' THEN 12 WHEN 'S' THEN 13 END) AS nodcnt
FROM parsed
