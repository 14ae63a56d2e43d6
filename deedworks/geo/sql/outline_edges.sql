-- The consecutive vertices of every ring of well-formed outlines, read one header or ring at a time.
WITH RECURSIVE walk AS (
    SELECT idpar, srid, outline[19:] AS rest, 0::BIGINT AS rings_left, 0 AS ring_no, '' AS vertices
    FROM chosen_shapes
    UNION ALL
    SELECT idpar, srid, rest[if(rings_left = 0, 19, 9 + 32 * n):],
        if(rings_left = 0, n, rings_left - 1), if(rings_left = 0, 0, ring_no + 1),
        if(rings_left = 0, '', rest[9:8 + 32 * n])
    FROM (
        SELECT *, if(rings_left = 0, rest[11:18], rest[:8]) AS word,
            ('0x' || word[7:8] || word[5:6] || word[3:4] || word[1:2])::BIGINT AS n
        FROM walk
        WHERE rest <> ''
    )
), rings AS (
    SELECT idpar, srid, length(rest) AS ring, ring_no = 1 AS is_shell,
        [unhex(array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))::BIT::DOUBLE
         FOR word IN regexp_extract_all(vertices, '.{16}')] AS c
    FROM walk
    WHERE vertices <> ''
)
SELECT idpar, srid, ring, is_shell, c[i] AS x1, c[i + 1] AS y1, c[i + 2] AS x2, c[i + 3] AS y2,
    (x1 - c[1]) * (y2 - c[2]) - (x2 - c[1]) * (y1 - c[2]) AS swept
FROM (SELECT *, unnest(range(1, len(c) - 2, 2)) AS i FROM rings)
