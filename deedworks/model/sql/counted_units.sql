-- One row per sale and unit.
SELECT *
FROM unit_table
QUALIFY row_number() OVER (PARTITION BY idmutinvar, idloc
                           ORDER BY no_disposition NULLS LAST, idpar) = 1
