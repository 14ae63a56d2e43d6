-- Every row counts at the step of the earliest line that gives it.
WITH origins AS (
    SELECT 'mutation' AS table_name, min(seq) AS seq FROM loaded_lines GROUP BY idmutinvar
    UNION ALL SELECT 'mutation_article_cgi', min(seq) FROM article_citations
        JOIN tax_articles USING (artcgi) GROUP BY idmutinvar, artcgi
    UNION ALL SELECT 'disposition', min(seq) FROM loaded_lines GROUP BY idmutinvar, no_disposition
    UNION ALL SELECT 'parcelle', min(seq) FROM loaded_lines GROUP BY idpar
    UNION ALL SELECT 'disposition_parcelle', min(seq) FROM loaded_lines GROUP BY sale_parcel
    UNION ALL SELECT 'adresse', min(seq) FROM loaded_lines GROUP BY address_key
    UNION ALL SELECT 'local', min(seq) FROM lines_with_units
        WHERE idloc IS NOT NULL GROUP BY sale_parcel, idloc
    UNION ALL SELECT 'volume', min(seq) FROM loaded_lines
        WHERE no_volume IS NOT NULL GROUP BY sale_parcel, no_volume
    UNION ALL SELECT 'suf', min(seq) FROM land_lines GROUP BY sale_parcel, land_key
    UNION ALL SELECT 'lot', min(seq) FROM lot_mentions GROUP BY sale_parcel, nolot, scarrez, idloc
    UNION ALL SELECT 'adresse_dispoparc', min(seq) FROM loaded_lines GROUP BY sale_parcel, address_key
    UNION ALL SELECT 'adresse_local', min(seq) FROM lines_with_units
        WHERE idloc IS NOT NULL GROUP BY sale_parcel, idloc, address_key
), inserted AS (
    SELECT table_name, file_name, coddep, count(*) AS n
    FROM origins
    JOIN loaded_lines USING (seq)
    GROUP BY ALL
), steps AS (
    SELECT *,
        unnest(['mutation', 'mutation_article_cgi', 'disposition', 'parcelle', 'disposition_parcelle',
                'adresse', 'local', 'volume', 'suf', 'lot', 'adresse_dispoparc', 'adresse_local'])
            AS table_name
    FROM (
        SELECT file_name, file_rank,
            unnest((SELECT list_distinct(list(coddep)) FROM line_codes)) AS coddep
        FROM file_precedence
    )
)
SELECT file_name, coddep, table_name, file_rank,
    (sum(coalesce(n, 0)) OVER so_far - coalesce(n, 0))::BIGINT AS n_before,
    coalesce(n, 0) AS n_inserted, (sum(coalesce(n, 0)) OVER so_far)::BIGINT AS n_after
FROM steps
LEFT JOIN inserted USING (table_name, file_name, coddep)
WINDOW so_far AS (PARTITION BY table_name ORDER BY file_rank, coddep)
