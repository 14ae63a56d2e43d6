-- Newly delivered registry lines of deeds that are not stored.
SELECT file_name, no_ligne, idmutinvar, idpar,
    CASE WHEN code_type_local IS NOT NULL THEN lpad(
        (row_number() OVER (PARTITION BY file_name, idmutinvar ORDER BY no_ligne))::VARCHAR, 5, '0')
    END AS unit_no
FROM (SELECT *, code_service_ch || '_' || reference_document AS idmutinvar FROM import_source_files)
JOIN imported_codes USING (file_name, no_ligne)
WHERE idmutinvar IS NOT NULL AND idmutinvar NOT IN (SELECT idmutinvar FROM kept_lines)
