-- Shapes, parcels and sales per department and projection.
WITH shapes AS (
    SELECT *, row_number() OVER () AS shape_no, left(idpar, if(idpar LIKE '97%', 3, 2)) AS coddep,
        CASE coddep WHEN '971' THEN 32620 WHEN '972' THEN 32620 WHEN '973' THEN 2972
                    WHEN '974' THEN 2975 ELSE 2154 END AS expected_srid
    FROM parcel_shapes
    WHERE idpar IS NOT NULL
)
SELECT shapes.coddep, srid, expected_srid, srid IS NOT DISTINCT FROM expected_srid AS conforms,
    count(DISTINCT shape_no) AS n_shapes, count(DISTINCT idpar) AS n_parcels,
    count(DISTINCT idmutinvar) AS n_sales
FROM shapes
LEFT JOIN sale_parcel_table USING (idpar)
GROUP BY ALL
