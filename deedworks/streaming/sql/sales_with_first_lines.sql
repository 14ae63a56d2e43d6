-- Each sale with the file and position of its first line.
SELECT sale_table.*, file_name, no_ligne
FROM sale_table
JOIN loaded_lines USING (idmutinvar)
QUALIFY seq = min(seq) OVER (PARTITION BY idmutinvar)
