-- Stored natures, then the unseen ones in alphabetical order.
SELECT * FROM sale_natures
UNION ALL
SELECT (SELECT coalesce(max(idnatmut), 0) FROM sale_natures)
    + row_number() OVER (ORDER BY nature_mutation), nature_mutation
FROM (SELECT nature_mutation FROM deed_lines EXCEPT SELECT libnatmut FROM sale_natures)
WHERE nature_mutation IS NOT NULL
