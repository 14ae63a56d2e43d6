-- The stream ends with the verdicts on the whole files.
SELECT * FROM validate_source_files
