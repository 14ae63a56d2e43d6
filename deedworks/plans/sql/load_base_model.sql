-- Rows per base table and department.
SELECT table_name, coddep, count(*) AS n_rows
FROM (
    SELECT 'mutation' AS table_name, coddep FROM sale_table
    UNION ALL SELECT 'mutation_article_cgi', coddep FROM sale_article_table
    UNION ALL SELECT 'disposition', coddep FROM disposition_table
    UNION ALL SELECT 'parcelle', coddep FROM parcel_table
    UNION ALL SELECT 'disposition_parcelle', coddep FROM sale_parcel_table
    UNION ALL SELECT 'adresse', coddep FROM address_table
    UNION ALL SELECT 'local', coddep FROM unit_table
    UNION ALL SELECT 'volume', coddep FROM volume_table
    UNION ALL SELECT 'suf', coddep FROM land_table
    UNION ALL SELECT 'lot', coddep FROM lot_table
    UNION ALL SELECT if(kind = 'unit', 'adresse_local', 'adresse_dispoparc'), coddep FROM address_links
)
GROUP BY ALL
