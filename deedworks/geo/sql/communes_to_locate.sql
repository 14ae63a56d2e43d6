-- Sold parcels per commune, and their shapes.
SELECT left(idpar, 5) AS codinsee, count(*) AS n_parcels, count(geomloc) AS n_with_point,
    count(geompar) AS n_with_outline, count(*) - count(srid) AS n_missing
FROM parcel_table
LEFT JOIN parcel_geometry USING (idpar)
GROUP BY ALL
