-- The hash of each block's line hashes.
SELECT file_name, block_start, coddep, count(*) AS n_lines,
    md5(string_agg(
        md5(concat(idpar, date_mutation,
                   CASE WHEN price IS NULL THEN '0' ELSE replace(valeur_fonciere, ',', '.') END,
                   coalesce(no_disposition, 0), address_key, unit_key, land_key)),
        ',' ORDER BY no_ligne)) AS idopendata
FROM described_lines
JOIN sale_blocks USING (file_name, no_ligne, coddep)
GROUP BY file_name, block_start, coddep
