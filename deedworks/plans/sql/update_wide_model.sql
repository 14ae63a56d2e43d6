-- The wide rows that a merge adds or changes.
WITH compared AS (
    SELECT holder, if(count(stored.content) = 0, 'inserted', 'updated') AS change,
        list(field ORDER BY field) FILTER (stored.content IS DISTINCT FROM merged.content) AS fields
    FROM stored_wide_cells AS stored FULL JOIN merged_wide_cells AS merged USING (holder, field)
    GROUP BY holder
)
SELECT holder.table_name, change, holder.idmutinvar, holder.no_disposition, holder.idpar,
    regexp_replace(holder.file_name, '^(stored|new)/', '') AS unit_file, holder.no_ligne AS unit_ligne,
    holder.coddep, if(change = 'inserted', [], fields) AS changed_columns
FROM compared
WHERE fields IS NOT NULL
