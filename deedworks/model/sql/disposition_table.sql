-- Priced clauses and their lots, from each clause's first batch.
WITH first_batch AS (
    SELECT *, [lot_1, lot_2, lot_3, lot_4, lot_5] AS lots
    FROM loaded_lines
    QUALIFY batch = min(batch) OVER (PARTITION BY idmutinvar, no_disposition)
), per_parcel AS (
    SELECT idmutinvar, no_disposition, coddep, min(seq) AS first_seq,
        first(price ORDER BY seq) AS price,
        coalesce(list_unique(flatten(list(lots) FILTER (nombre_de_lots <> 0))), 0)::BIGINT
            + coalesce(sum(nombre_de_lots) FILTER (nombre_de_lots > 5), 0)
            - coalesce(list_unique(flatten(list(lots) FILTER (nombre_de_lots > 5))), 0) AS nblot
    FROM first_batch
    GROUP BY idmutinvar, no_disposition, coddep, idpar
)
SELECT idmutinvar, no_disposition, first(price ORDER BY first_seq) AS valeurfonc,
    sum(nblot)::BIGINT AS nblot, coddep
FROM per_parcel
GROUP BY idmutinvar, no_disposition, coddep
