-- Sale parcels with their shapes.
SELECT idmutinvar, no_disposition, idpar, srid, geomloc, geompar, area
FROM sale_parcel_table
LEFT JOIN parcel_geometry USING (idpar)
