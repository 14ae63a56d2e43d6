-- The first line of each sale.
SELECT idmutinvar, idopendata, nature_mutation, code_service_ch AS codservch,
    reference_document AS refdoc, date_mutation AS datemut, anneemut, moismut, coddep, file_name, seq
FROM loaded_lines
QUALIFY seq = min(seq) OVER (PARTITION BY idmutinvar)
