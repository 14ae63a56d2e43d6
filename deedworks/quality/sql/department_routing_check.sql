-- The outcome of every staged line.
SELECT line.file_name, line.coddep AS line_coddep, sale.coddep AS sale_coddep,
    CASE WHEN line.coddep IS NULL THEN 'no_department'
         WHEN kept.idmutinvar IS NULL THEN 'superseded'
         WHEN sale.coddep = line.coddep THEN 'home'
         ELSE 'elsewhere' END AS outcome,
    count(*) AS n_lines, count(DISTINCT kept.idmutinvar) AS n_sales
FROM line_codes line
LEFT JOIN kept_lines kept ON kept.file_name = line.file_name AND kept.no_ligne = line.no_ligne
LEFT JOIN sale_heads sale ON sale.idmutinvar = kept.idmutinvar
GROUP BY ALL
