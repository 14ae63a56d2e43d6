-- One row per unit of each sale parcel.
WITH units AS (
    SELECT unit_file, unit_ligne, idmutinvar, no_disposition, idpar, idloc, idloc_reel,
        first(identifiant_local ORDER BY seq) AS identloc,
        any_value(code_type_local ORDER BY seq) AS codtyploc,
        any_value(type_local ORDER BY seq) AS libtyploc,
        any_value(nombre_pieces_principales ORDER BY seq) AS nbpprinc,
        any_value(surface_reelle_bati ORDER BY seq)::BIGINT AS sbati
    FROM lines_with_units
    WHERE idloc IS NOT NULL AND batch = unit_batch
    GROUP BY ALL
)
SELECT unit_file AS file_name, unit_ligne AS no_ligne, units.* EXCLUDE (unit_file, unit_ligne),
    coddep, datemut
FROM units
JOIN sale_heads USING (idmutinvar)
