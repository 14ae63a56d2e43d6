-- Each unit row against every day of its unit's calendar.
WITH calendar AS (
    SELECT idloc, datemut AS day, list(DISTINCT idmutinvar ORDER BY idmutinvar) AS sales
    FROM unit_table
    GROUP BY ALL
)
SELECT file_name, no_ligne, idmutinvar, idloc_reel, datemut,
    (sum(len(sales)) FILTER (day = datemut))::BIGINT AS nbmutjour,
    (sum(len(sales)) FILTER (year(day) = year(datemut)))::BIGINT AS nbmutannee,
    max(day) FILTER (day < datemut) AS datemutpre,
    arg_max(sales, day) FILTER (day < datemut) AS l_idmutpre,
    min(day) FILTER (day > datemut) AS datemutsui,
    arg_min(sales, day) FILTER (day > datemut) AS l_idmutsui
FROM unit_table
JOIN calendar USING (idloc)
GROUP BY file_name, no_ligne, idmutinvar, idloc_reel, datemut
