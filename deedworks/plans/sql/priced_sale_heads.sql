-- Each sale's department, date, price and number of clauses.
SELECT coddep, idmutinvar, datemut, valeurfonc, nbdispo
FROM sale_heads
JOIN sale_prices USING (idmutinvar)
