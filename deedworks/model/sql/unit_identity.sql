-- The unit that each kept line describes.
SELECT file_name, no_ligne, idmutinvar, idloc_reel, NULL::BIGINT AS unit_line, idloc_reel AS idloc
FROM loaded_lines
WHERE idloc_reel IS NOT NULL
UNION ALL
SELECT file_name, no_ligne, idmutinvar, NULL, unit_line,
    concat(codinsee, '-file', file_rank, '-line', unit_line)
FROM unnumbered_units
