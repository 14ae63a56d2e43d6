-- Sales with units or volumes, and off-plan sales.
SELECT idmutinvar, codtypbien
FROM building_codes
JOIN sale_terms USING (idmutinvar)
WHERE codtypbien <> '101' OR vefa
