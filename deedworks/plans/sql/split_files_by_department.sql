-- The lines of four departments in valid files, renumbered.
SELECT file_name[:-5] || '_d22-29-35-56.txt' AS out_file,
    row_number() OVER (PARTITION BY file_name ORDER BY no_ligne) AS out_line, fields
FROM inbox_fields
JOIN validate_source_files USING (file_name)
WHERE valid AND no_ligne > 0 AND fields[19] IN ('22', '29', '35', '56')
