-- Sale parcels with their land areas and history.
SELECT base.*, parcvendue, areas.* EXCLUDE (idmutinvar, no_disposition, idpar), nbmutjour,
    nbmutannee, datemutpre, l_idmutpre, datemutsui, l_idmutsui
FROM sale_parcel_table base
JOIN parcel_land_surfaces areas USING (idmutinvar, idpar)
JOIN parcel_sale_history history USING (idmutinvar, idpar)
WHERE areas.no_disposition IS NOT DISTINCT FROM base.no_disposition
    AND history.no_disposition IS NOT DISTINCT FROM base.no_disposition
