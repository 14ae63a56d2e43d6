-- Sales per tile that the bounds of their parcels reach.
WITH strips AS (
    SELECT *, unnest(generate_series(floor(xmin / 500)::BIGINT, floor(xmax / 500)::BIGINT)) AS tile_x
    FROM parcel_geometry
), tiles AS (
    SELECT *, unnest(generate_series(floor(ymin / 500)::BIGINT, floor(ymax / 500)::BIGINT)) AS tile_y
    FROM strips
)
SELECT srid, tile_x, tile_y, count(DISTINCT idmutinvar) AS n_sales,
    count(DISTINCT idpar) AS n_parcels, min(datemut) AS first_date, max(datemut) AS last_date
FROM tiles
JOIN sale_parcel_table USING (idpar)
GROUP BY ALL
