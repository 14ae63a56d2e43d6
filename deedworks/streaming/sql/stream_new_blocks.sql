-- The first block to arrive with each fingerprint.
SELECT coddep, idopendata, file_name, block_start, n_lines, date_mutation AS datemut
FROM block_fingerprints
JOIN file_arrivals USING (file_name)
JOIN (SELECT file_name, no_ligne AS block_start, date_mutation FROM deed_lines)
    USING (file_name, block_start)
QUALIFY row_number() OVER (PARTITION BY coddep, idopendata
                           ORDER BY arrival, file_name, block_start) = 1
