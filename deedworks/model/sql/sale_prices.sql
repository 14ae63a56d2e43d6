-- Each sale's price, clauses and lots.
SELECT idmutinvar, sum(valeurfonc)::DECIMAL(18, 2) AS valeurfonc, count(*) AS nbdispo,
    sum(nblot)::BIGINT AS nblot
FROM disposition_table
GROUP BY idmutinvar
