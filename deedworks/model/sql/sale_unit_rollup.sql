-- Each sale's units and built areas by type and room band.
WITH gathered AS (
    SELECT idmutinvar, count(idloc) AS nblocmut,
        coalesce(list(idloc ORDER BY idloc) FILTER (idloc IS NOT NULL), []) AS l_idlocmut,
        coalesce(sum(sbati), 0)::BIGINT AS sbati,
        list(struct_pack(kind := codtyploc, area := coalesce(sbati, 0),
                         band := CASE WHEN nbpprinc < 1 THEN 1 WHEN nbpprinc > 5 THEN 5
                                      ELSE nbpprinc END)) AS units
    FROM sale_heads
    LEFT JOIN counted_units USING (idmutinvar)
    GROUP BY idmutinvar
), sorted AS (
    -- Areas in 14 groups: the four types, then five bands of flats, then five bands of houses.
    SELECT *,
        [[u.area FOR u IN units IF u.kind = k] FOR k IN range(1, 5)]
        || [[u.area FOR u IN units IF u.kind = 2 AND u.band = b] FOR b IN range(1, 6)]
        || [[u.area FOR u IN units IF u.kind = 1 AND u.band = b] FOR b IN range(1, 6)] AS sorts
    FROM gathered
), totals AS (
    SELECT *, [len(areas) FOR areas IN sorts] AS n,
        [coalesce(list_sum(areas), 0)::BIGINT FOR areas IN sorts] AS s
    FROM sorted
)
SELECT idmutinvar, nblocmut, l_idlocmut,
    n[1] AS nblocmai, n[2] AS nblocapt, n[3] AS nblocdep, n[4] AS nblocact,
    n[5] AS nbapt1pp, n[6] AS nbapt2pp, n[7] AS nbapt3pp, n[8] AS nbapt4pp, n[9] AS nbapt5pp,
    n[10] AS nbmai1pp, n[11] AS nbmai2pp, n[12] AS nbmai3pp, n[13] AS nbmai4pp, n[14] AS nbmai5pp,
    sbati, s[1] AS sbatmai, s[2] AS sbatapt, s[4] AS sbatact,
    s[5] AS sapt1pp, s[6] AS sapt2pp, s[7] AS sapt3pp, s[8] AS sapt4pp, s[9] AS sapt5pp,
    s[10] AS smai1pp, s[11] AS smai2pp, s[12] AS smai3pp, s[13] AS smai4pp, s[14] AS smai5pp
FROM totals
