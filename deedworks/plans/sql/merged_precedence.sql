-- Stored files, then new ones; a prefix keeps equal names apart.
SELECT 'stored/' || file_name AS file_name, file_rank FROM file_precedence
UNION ALL
SELECT 'new/' || file_name, file_rank + (SELECT count(*) FROM file_precedence)
FROM imported_precedence
