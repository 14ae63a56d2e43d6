-- Keys with more than one variant.
WITH claims AS (
    SELECT 'sale' AS rule, idmutinvar AS key_text, seq,
        [idopendata, date_mutation::VARCHAR, nature_mutation, coddep] AS variant
    FROM loaded_lines
    UNION ALL
    SELECT 'address', address_key, seq, [coddep] FROM loaded_lines
    UNION ALL
    SELECT 'unit', idmutinvar || '/' || idloc_reel, seq, [unit_key] FROM loaded_lines
    UNION ALL
    SELECT 'article',
        idmutinvar || '/' || unnest([art_cgi_1, art_cgi_2, art_cgi_3, art_cgi_4, art_cgi_5]), seq,
        [unnest(['1', '2', '3', '4', '5'])]
    FROM loaded_lines
)
SELECT rule, key_text, count(DISTINCT variant) AS n_variants, count(DISTINCT seq) AS n_lines
FROM claims
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING n_variants > 1
