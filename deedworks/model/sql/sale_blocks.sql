-- Runs of consecutive lines that form one sale.
WITH compared AS (
    SELECT file_name, no_ligne, coddep,
        (lag(date_mutation) OVER run = date_mutation
         AND lag(nature_mutation) OVER run = nature_mutation
         AND (lag(no_disposition) OVER run < no_disposition
              OR lag(no_disposition) OVER run = no_disposition
                 AND coalesce(lag(price) OVER run, 0) = coalesce(price, 0))) IS NOT TRUE AS opens
    FROM described_lines
    WHERE coddep IS NOT NULL
    WINDOW run AS (PARTITION BY file_name, coddep ORDER BY no_ligne)
)
SELECT *,
    max(no_ligne) FILTER (opens) OVER (PARTITION BY file_name, coddep ORDER BY no_ligne)
        AS block_start
FROM compared
