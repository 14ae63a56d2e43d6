-- The stored rows outside the newly delivered departments, and the new rows.
SELECT * FROM model_rows ANTI JOIN imported_codes USING (coddep)
UNION ALL
SELECT * FROM refreshed_run_rows
