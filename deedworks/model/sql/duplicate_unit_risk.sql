-- Groups of unnumbered unit lines in which a description repeats.
SELECT file_name, block_start, no_disposition, idpar, count(*) AS n_lines, n_unit_keys,
    count(DISTINCT land_key) AS n_land_keys, land_gcd, count(*) // land_gcd AS n_land_pieces,
    CASE WHEN land_gcd = n_unit_keys THEN 'cross_product'
         WHEN count(DISTINCT land_key) = 1 THEN 'one_land_use'
         ELSE 'numbered' END AS pattern,
    count(DISTINCT unit_line) AS n_units
FROM unnumbered_units
GROUP BY file_name, block_start, no_disposition, idpar, n_unit_keys, land_gcd
HAVING count(*) > n_unit_keys
