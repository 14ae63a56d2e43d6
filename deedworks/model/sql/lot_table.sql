-- One row per lot, floor area and unit.
SELECT DISTINCT idmutinvar, no_disposition, idpar, nolot, scarrez, unit_file, unit_ligne,
    sale_heads.coddep
FROM lot_mentions
JOIN sale_heads USING (idmutinvar)
