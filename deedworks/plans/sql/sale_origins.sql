-- Each sale with the first and last, by name, of the files that its lines come from.
SELECT idmutinvar, priced_sale_heads.coddep, datemut, valeurfonc, nbdispo,
    count(DISTINCT idpar) AS nbpar, min(file_name) AS first_file, max(file_name) AS last_file
FROM priced_sale_heads
JOIN loaded_lines USING (idmutinvar)
GROUP BY ALL
