-- Staged lines with their prices and floor areas as numbers.
SELECT deed_lines.* EXCLUDE (received_at)
    REPLACE (price AS valeur_fonciere, area_1 AS carrez_1, area_2 AS carrez_2, area_3 AS carrez_3,
             area_4 AS carrez_4, area_5 AS carrez_5)
FROM deed_lines
JOIN line_values USING (file_name, no_ligne)
