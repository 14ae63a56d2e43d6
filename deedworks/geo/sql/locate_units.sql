-- Units with their parcel's locator.
SELECT file_name, no_ligne, idmutinvar, idpar, srid, geomloc, x, y
FROM unit_table
LEFT JOIN parcel_geometry USING (idpar)
