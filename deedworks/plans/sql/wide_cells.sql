-- Every non-null value of the three wide tables, as text, with the row that holds it.
WITH wide_rows AS (
    SELECT 'mutation' AS table_name, wide_sales.*, codtypbien, n_points, n_outlines, n_sold_outlines
    FROM wide_sales JOIN complement_model USING (idmutinvar)
    UNION ALL BY NAME SELECT 'disposition_parcelle' AS table_name, * FROM wide_sale_parcel_table
    UNION ALL BY NAME SELECT 'local' AS table_name, * FROM wide_unit_table
), texts AS (
    SELECT struct_pack(table_name, idmutinvar, no_disposition, idpar, file_name, no_ligne, coddep) AS holder,
        COLUMNS(*)::VARCHAR
    FROM wide_rows
)
UNPIVOT texts ON COLUMNS(* EXCLUDE (holder)) INTO NAME field VALUE content
