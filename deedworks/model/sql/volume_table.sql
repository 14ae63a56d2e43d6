-- One row per volume of each sale parcel.
SELECT DISTINCT idmutinvar, no_disposition, idpar, no_volume AS novolume, sale_heads.coddep
FROM loaded_lines
JOIN sale_heads USING (idmutinvar)
WHERE no_volume IS NOT NULL
