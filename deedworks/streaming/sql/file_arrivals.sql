-- When each file arrived.
SELECT file_name, min(received_at) AS arrival FROM deed_lines GROUP BY file_name
