-- The rows under every name; a failed switch leaves those of the first edition.
WITH held AS (
    SELECT unnest(['first', 'failed']) AS moment, table_name, coddep FROM model_rows
    UNION ALL
    SELECT 'refreshed', table_name, coddep FROM refreshed_model_rows
), namespaces AS (
    SELECT moment, coddep FROM held
    UNION
    SELECT unnest(['first', 'failed', 'refreshed']), NULL
), entries AS (
    SELECT moment, table_name, unnest([coddep, NULL]) AS coddep, 1 AS n FROM held
    UNION ALL
    SELECT moment,
        unnest(['mutation', 'mutation_article_cgi', 'disposition', 'parcelle', 'disposition_parcelle', 'adresse',
                'local', 'volume', 'suf', 'lot', 'adresse_dispoparc', 'adresse_local']),
        coddep, 0
    FROM namespaces
), code_lists AS (
    SELECT 'tax_articles' AS table_name, count(*) AS n FROM tax_articles
    UNION ALL SELECT 'land_uses', count(*) FROM land_uses
    UNION ALL SELECT 'special_land_uses', count(*) FROM special_land_uses
    UNION ALL SELECT 'sale_natures', count(*) FROM sale_natures
    UNION ALL SELECT 'unit_types', count(*) FROM unit_types
)
SELECT moment, table_name, coddep, sum(n)::BIGINT AS n_rows FROM entries GROUP BY ALL
UNION ALL
SELECT unnest(['first', 'failed', 'refreshed']), table_name, NULL, n FROM code_lists
