-- One row per parcel in its department's projection, its outline as a multipolygon in hexadecimal.
SELECT idpar, left(idpar, if(idpar LIKE '97%', 3, 2)) AS coddep, srid, geomloc,
    if(hex(geompar) LIKE '0103%', '010600000001000000', '') || hex(geompar) AS outline
FROM parcel_shapes
WHERE srid = CASE left(idpar, 3) WHEN '971' THEN 32620 WHEN '972' THEN 32620 WHEN '973' THEN 2972
                                 WHEN '974' THEN 2975 ELSE 2154 END
    AND idpar IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idpar ORDER BY geompar NULLS LAST, geomloc NULLS LAST) = 1
