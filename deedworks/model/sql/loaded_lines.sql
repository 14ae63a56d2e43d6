-- The kept lines in full, numbered in load order (seq) and by file and department (batch).
WITH kept AS (
    SELECT * EXCLUDE (n_lines),
        CASE WHEN opendata THEN idopendata ELSE code_service_ch || '_' || reference_document END
            AS idmutinvar
    FROM described_lines
    JOIN sale_blocks USING (file_name, no_ligne, coddep)
    JOIN block_fingerprints USING (file_name, block_start, coddep)
    JOIN (SELECT file_name, file_rank FROM file_precedence) USING (file_name)
    QUALIFY file_rank = min(file_rank) OVER (PARTITION BY coddep, idopendata)
)
SELECT *,
    row_number() OVER (ORDER BY file_rank, coddep, no_ligne) AS seq,
    dense_rank() OVER (ORDER BY file_rank, coddep) AS batch,
    dense_rank() OVER (ORDER BY idmutinvar, no_disposition, idpar) AS sale_parcel
FROM kept
