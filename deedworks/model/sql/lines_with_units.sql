-- The kept lines, each with its unit and that unit's first line in the sale parcel, if it has one.
SELECT loaded_lines.*, idloc,
    CASE WHEN idloc IS NOT NULL THEN first(file_name) OVER unit END AS unit_file,
    CASE WHEN idloc IS NOT NULL THEN first(no_ligne) OVER unit END AS unit_ligne,
    first(batch) OVER unit AS unit_batch
FROM loaded_lines
LEFT JOIN (SELECT file_name, no_ligne, idloc FROM unit_identity) USING (file_name, no_ligne)
WINDOW unit AS (PARTITION BY sale_parcel, idloc ORDER BY seq)
