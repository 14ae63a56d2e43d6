-- Each sale parcel against every day of its parcel's calendar.
WITH calendar AS (
    SELECT idpar, datemut AS day, list(DISTINCT idmutinvar ORDER BY idmutinvar) AS sales
    FROM flagged_sale_parcels
    WHERE parcvendue
    GROUP BY ALL
)
SELECT idmutinvar, no_disposition, idpar, datemut, parcvendue,
    coalesce(sum(len(sales)) FILTER (day = datemut AND parcvendue), 0)::BIGINT AS nbmutjour,
    coalesce(sum(len(sales)) FILTER (year(day) = year(datemut)), 0)::BIGINT AS nbmutannee,
    max(day) FILTER (day < datemut) AS datemutpre,
    arg_max(sales, day) FILTER (day < datemut) AS l_idmutpre,
    min(day) FILTER (day > datemut) AS datemutsui,
    arg_min(sales, day) FILTER (day > datemut) AS l_idmutsui
FROM flagged_sale_parcels
LEFT JOIN calendar USING (idpar)
GROUP BY idmutinvar, no_disposition, idpar, datemut, parcvendue
