-- Each sale parcel's land pieces, total area and thirteen class areas.
WITH pieces AS (
    SELECT named.idmutinvar, named.no_disposition, named.idpar, count(idsufinvar) AS nbsuf,
        coalesce(sum(nbsufidt * sterr), 0) AS sterr,
        list(struct_pack(class := nodcnt, area := nbsufidt * sterr)) AS areas
    FROM sale_parcel_table named
    LEFT JOIN land_table land ON land.idmutinvar = named.idmutinvar AND land.idpar = named.idpar
        AND land.no_disposition IS NOT DISTINCT FROM named.no_disposition
    GROUP BY ALL
)
SELECT * EXCLUDE (areas),
    [coalesce(list_sum([piece.area FOR piece IN areas IF piece.class = wanted]), 0)::BIGINT
     FOR wanted IN range(1, 14)] AS d
FROM pieces
