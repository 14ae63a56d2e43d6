-- The leaves of the type tree with their five levels.
WITH labels AS (SELECT map(list(codtypbien), list(libtypbien)) AS label FROM property_types)
SELECT codtypbien, libtypbien,
    codtypbien[:1] AS niv1, label[niv1] AS libniv1, codtypbien[:2] AS niv2, label[niv2] AS libniv2,
    codtypbien[:3] AS niv3, label[niv3] AS libniv3, codtypbien[:4] AS niv4, label[niv4] AS libniv4,
    codtypbien[:5] AS niv5, label[niv5] AS libniv5
FROM (SELECT *, (SELECT label FROM labels) AS label FROM property_types) leaf
WHERE NOT EXISTS (
    SELECT 1 FROM property_types child
    WHERE starts_with(child.codtypbien, leaf.codtypbien) AND child.codtypbien <> leaf.codtypbien)
