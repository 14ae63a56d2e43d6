-- Each sale's points, outlines and sold outlines, in the projection of its department.
WITH sales AS (
    SELECT idmutinvar,
        CASE coddep WHEN '971' THEN 32620 WHEN '972' THEN 32620 WHEN '973' THEN 2972
                    WHEN '974' THEN 2975 ELSE 2154 END AS srid
    FROM sale_heads
), wanted AS (
    SELECT 'points' AS part, idmutinvar, idpar FROM unit_table
    UNION SELECT 'all', idmutinvar, idpar FROM sale_parcel_table
    UNION SELECT 'sold', idmutinvar, idpar FROM land_table
), projected AS MATERIALIZED (
    SELECT * FROM wanted JOIN sales USING (idmutinvar)
), shapes AS (
    SELECT *, hex(geompar) AS h FROM projected JOIN parcel_geometry USING (idpar, srid)
), members AS (
    SELECT DISTINCT part, idmutinvar, x, y, NULL AS idpar, NULL AS area, 1 AS size,
        hex(geomloc) AS bytes
    FROM shapes
    WHERE part = 'points' AND geomloc IS NOT NULL
    UNION ALL
    SELECT part, idmutinvar, NULL, NULL, idpar, area,
        ('0x' || h[17:18] || h[15:16] || h[13:14] || h[11:12])::BIGINT, h[19:]
    FROM shapes
    WHERE part <> 'points' AND geompar IS NOT NULL
), gathered AS (
    SELECT part, idmutinvar, count(*) AS n, sum(area) AS area,
        printf('%08X', sum(size)::BIGINT) AS total,
        string_agg(bytes, '' ORDER BY x, y, idpar) AS bytes
    FROM members
    GROUP BY part, idmutinvar
), geometries AS (
    SELECT *, total[7:8] || total[5:6] || total[3:4] || total[1:2] AS size,
        unhex(CASE WHEN part <> 'points' THEN '0106000000' || size
                   WHEN n > 1 THEN '0104000000' || size
                   ELSE '' END || bytes) AS wkb
    FROM gathered
)
SELECT idmutinvar, srid,
    coalesce(max(n) FILTER (part = 'points'), 0) AS n_points,
    max(wkb) FILTER (part = 'points') AS geomlocmut,
    coalesce(max(n) FILTER (part = 'all'), 0) AS n_outlines,
    max(area) FILTER (part = 'all') AS area, max(wkb) FILTER (part = 'all') AS geompar,
    coalesce(max(n) FILTER (part = 'sold'), 0) AS n_sold_outlines,
    max(area) FILTER (part = 'sold') AS sold_area, max(wkb) FILTER (part = 'sold') AS geomparmut
FROM sales
LEFT JOIN geometries USING (idmutinvar)
GROUP BY idmutinvar, srid
