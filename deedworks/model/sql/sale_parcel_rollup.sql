-- Each sale's communes, sheets, parcels and volumes.
SELECT idmutinvar, count(DISTINCT codcomm) AS nbcomm,
    list(DISTINCT codinsee ORDER BY codinsee) AS l_codinsee,
    count(DISTINCT nosect) AS nbsection, list(DISTINCT nosect ORDER BY nosect) AS l_section,
    count(DISTINCT idpar) AS nbpar, list(DISTINCT idpar ORDER BY idpar) AS l_idpar,
    count(DISTINCT idpar) FILTER (parcvendue) AS nbparmut,
    coalesce(list(DISTINCT idpar ORDER BY idpar) FILTER (parcvendue), []) AS l_idparmut,
    (SELECT count(*) FROM volume_table WHERE volume_table.idmutinvar = named.idmutinvar) AS nbvolmut
FROM flagged_sale_parcels named
GROUP BY idmutinvar
