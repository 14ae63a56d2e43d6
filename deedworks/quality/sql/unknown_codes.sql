-- Delivered codes that their lookup lacks.
WITH used AS (
    SELECT DISTINCT file_name, no_ligne, date_mutation,
        unnest(['sale_natures', 'land_uses', 'special_land_uses', 'unit_types', 'tax_articles',
                'tax_articles', 'tax_articles', 'tax_articles', 'tax_articles']) AS lookup,
        unnest([nature_mutation, nature_culture, nature_culture_speciale, code_type_local::VARCHAR,
                art_cgi_1, art_cgi_2, art_cgi_3, art_cgi_4, art_cgi_5]) AS code
    FROM deed_lines
), known AS (
    SELECT 'sale_natures' AS lookup, libnatmut AS code FROM sale_natures
    UNION ALL SELECT 'land_uses', natcult FROM land_uses
    UNION ALL SELECT 'special_land_uses', natcultspe FROM special_land_uses
    UNION ALL SELECT 'unit_types', codtyploc::VARCHAR FROM unit_types
    UNION ALL SELECT 'tax_articles', artcgi FROM tax_articles
)
SELECT lookup, code, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    min(date_mutation) AS first_date, max(date_mutation) AS last_date
FROM used
ANTI JOIN known USING (lookup, code)
WHERE code IS NOT NULL
GROUP BY ALL
