-- Deeds against the blocks that hold their lines.
WITH placed AS (
    SELECT *,
        count(*) OVER (PARTITION BY file_name, block_start)
            > count(*) OVER (PARTITION BY file_name, block_start, code_service_ch,
                             reference_document) AS shares_block
    FROM sale_blocks
    JOIN deed_lines USING (file_name, no_ligne)
), deeds AS (
    SELECT file_name, coddep, count(DISTINCT block_start) > 1 AS split,
        bool_or(shares_block) AS merged
    FROM placed
    WHERE code_service_ch IS NOT NULL AND reference_document IS NOT NULL
    GROUP BY file_name, coddep, code_service_ch, reference_document
)
SELECT file_name, coddep, count(*) AS n_deeds, count(*) FILTER (split) AS n_split,
    count(*) FILTER (merged) AS n_merged, count(*) FILTER (NOT (split OR merged)) AS n_exact,
    n_exact / n_deeds AS exact_share
FROM deeds
GROUP BY file_name, coddep
