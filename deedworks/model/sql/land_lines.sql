-- The lines that give a sale parcel its land.
SELECT *
FROM loaded_lines
WHERE nature_culture IS NOT NULL
QUALIFY batch = min(batch) OVER (PARTITION BY sale_parcel)
