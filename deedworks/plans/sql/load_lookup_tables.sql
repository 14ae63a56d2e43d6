-- Stored codes, and the codes that only the new editions have.
WITH stored AS (
    SELECT 'tax_articles' AS lookup, artcgi AS code, libartcgi AS label FROM tax_articles
    UNION ALL SELECT 'land_uses', * FROM land_uses
    UNION ALL SELECT 'special_land_uses', * FROM special_land_uses
    UNION ALL SELECT 'sale_natures', idnatmut::VARCHAR, libnatmut FROM sale_natures
    UNION ALL SELECT 'unit_types', codtyploc::VARCHAR, libtyploc FROM unit_types
), offered AS (
    SELECT file_name[:-5] AS lookup, split_part(line_text, '|', 1) AS code,
        min(nullif(line_text[instr(line_text, '|') + 1:], '')) AS label
    FROM lookup_lines
    WHERE file_name IN ('tax_articles.csv', 'land_uses.csv', 'special_land_uses.csv')
        AND instr(line_text, '|') > 1
    GROUP BY ALL
)
SELECT *, false AS added FROM stored
UNION ALL
SELECT *, true FROM offered ANTI JOIN stored USING (lookup, code)
