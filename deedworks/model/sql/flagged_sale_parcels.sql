-- Sale parcels, with whether each has land.
SELECT *,
    EXISTS (SELECT 1 FROM land_table land
            WHERE land.idmutinvar = named.idmutinvar AND land.idpar = named.idpar
                AND land.no_disposition IS NOT DISTINCT FROM named.no_disposition) AS parcvendue
FROM sale_parcel_table named
