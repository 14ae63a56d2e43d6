-- Each parcel's locator and outline with their measures.
WITH rings AS (
    SELECT idpar, if(is_shell, 1, -1) * abs(sum(swept)) / 2 AS area, min(x1) AS xmin,
        min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax
    FROM outline_edges
    GROUP BY idpar, ring, is_shell
), measures AS (
    SELECT idpar, sum(area) AS area, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax,
        max(ymax) AS ymax
    FROM rings
    GROUP BY idpar
), located AS (
    SELECT *,
        [unhex(array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))::BIT::DOUBLE
         FOR word IN regexp_extract_all(hex(geomloc)[11:], '.{16}')] AS c
    FROM chosen_shapes
)
SELECT idpar, coddep, srid, geomloc, c[1] AS x, c[2] AS y,
    CASE WHEN area IS NOT NULL THEN unhex(outline) END AS geompar, area, xmin, ymin, xmax, ymax
FROM located
LEFT JOIN measures USING (idpar)
