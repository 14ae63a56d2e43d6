-- The sale parcels and units at each address.
WITH links AS (
    SELECT 'parcel' AS kind, address_key AS idadrinvar, idmutinvar, no_disposition, idpar,
        NULL AS unit_file, NULL AS unit_ligne
    FROM loaded_lines
    UNION
    SELECT 'unit', address_key, idmutinvar, no_disposition, idpar, unit_file, unit_ligne
    FROM lines_with_units
    WHERE idloc IS NOT NULL
)
SELECT links.*, coddep FROM links JOIN sale_heads USING (idmutinvar)
