-- One row per sale parcel or unit and sale that its history names, with that sale's department.
WITH histories AS (
    SELECT 'disposition_parcelle' AS table_name, idmutinvar, no_disposition, idpar, NULL::VARCHAR AS unit_file,
        NULL::BIGINT AS unit_ligne, l_idmutpre, l_idmutsui
    FROM parcel_sale_history
    UNION ALL
    SELECT 'local', idmutinvar, no_disposition, idpar, file_name, no_ligne, l_idmutpre, l_idmutsui
    FROM wide_unit_table
), links AS (
    SELECT *, 'previous' AS direction, unnest(l_idmutpre) AS linked_sale FROM histories
    UNION ALL
    SELECT *, 'next', unnest(l_idmutsui) FROM histories
)
SELECT table_name, own.coddep, links.idmutinvar, no_disposition, idpar, unit_file, unit_ligne, direction,
    linked_sale, other.coddep AS linked_coddep
FROM links
JOIN sale_heads own ON own.idmutinvar = links.idmutinvar
JOIN sale_heads other ON other.idmutinvar = linked_sale
