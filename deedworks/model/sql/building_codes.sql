-- The code that each sale has if it counts as built.
SELECT idmutinvar,
    CASE
        WHEN nbvolmut > 0 THEN '102'
        WHEN nblocmut = 0 THEN '101'
        WHEN nblocact > 0 THEN if(nblocmai + nblocapt = 0, '14', '152')
        WHEN nblocmai > 0 AND nblocapt > 0 THEN '151'
        WHEN nblocmai > 1 THEN '112'
        WHEN nblocmai = 1 THEN if(sbati < 9, '110', '111')
        WHEN nblocapt = 1 AND sbati > 9 THEN '121'
        WHEN nblocapt > 0 THEN if(nblocapt = 2, '122', '120')
        WHEN nblocdep > 0 THEN if(nblocdep = 1, '131', '132')
        ELSE 'PROBLEME'
    END AS codtypbien
FROM sale_unit_rollup
JOIN sale_parcel_rollup USING (idmutinvar)
