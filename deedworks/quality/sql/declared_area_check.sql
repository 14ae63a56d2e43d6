-- Declared against drawn area.
SELECT idmutinvar, no_disposition, idpar, sum(sterr)::BIGINT AS declared_area, area AS drawn_area,
    declared_area / area AS ratio
FROM land_table
JOIN parcel_geometry USING (idpar)
WHERE area > 0
GROUP BY idmutinvar, no_disposition, idpar, area
HAVING abs(declared_area - area) > area / 4
