-- Open-data sales with the date and parcels of a sale from another file.
SELECT idmutinvar, first(idmutinvar) OVER alike AS original, file_name,
    first(file_name) OVER alike AS original_file, valeurfonc AS price,
    first(valeurfonc) OVER alike AS original_price
FROM sale_heads
JOIN sale_prices USING (idmutinvar)
JOIN sale_parcel_rollup USING (idmutinvar)
WINDOW alike AS (PARTITION BY datemut, l_idpar ORDER BY seq)
QUALIFY (codservch IS NULL OR refdoc IS NULL) AND file_name <> original_file
