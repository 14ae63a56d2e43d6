-- The sale table with all its measures.
SELECT *
FROM sale_table
JOIN (SELECT * EXCLUDE (libnatmut) FROM sale_terms) USING (idmutinvar)
JOIN sale_parcel_rollup USING (idmutinvar)
JOIN sale_land_rollup USING (idmutinvar)
JOIN sale_unit_rollup USING (idmutinvar)
