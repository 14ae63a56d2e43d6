-- Gapless numbers in the order of each natural key.
SELECT file_name, no_ligne, idmutinvar, no_disposition, idpar, address_key,
    dense_rank() OVER (ORDER BY idmutinvar) AS idmutation,
    dense_rank() OVER (ORDER BY idmutinvar, no_disposition NULLS FIRST) AS iddispo,
    dense_rank() OVER (ORDER BY idpar) AS idparcelle,
    dense_rank() OVER (ORDER BY idmutinvar, no_disposition NULLS FIRST, idpar) AS iddispopar,
    dense_rank() OVER (ORDER BY address_key) AS idadresse
FROM loaded_lines
