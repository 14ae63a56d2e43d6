-- Every staged line with its codes and values.
SELECT *
FROM deed_lines
JOIN line_codes USING (file_name, no_ligne)
JOIN line_values USING (file_name, no_ligne)
