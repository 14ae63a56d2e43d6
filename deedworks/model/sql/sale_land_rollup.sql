-- Each sale's land, taking every parcel in its first clause.
WITH chosen AS (
    SELECT *
    FROM sale_parcel_land
    QUALIFY row_number() OVER (PARTITION BY idmutinvar, idpar ORDER BY no_disposition NULLS LAST) = 1
), totals AS (
    SELECT idmutinvar, sum(nbsuf)::BIGINT AS nbsuf, sum(sterr)::BIGINT AS sterr, list(d) AS parcels
    FROM chosen
    GROUP BY idmutinvar
)
SELECT idmutinvar, nbsuf, sterr,
    [list_sum([areas[wanted] FOR areas IN parcels])::BIGINT FOR wanted IN range(1, 14)] AS l_dcnt
FROM totals
