-- One row per sale.
SELECT idmutinvar, idopendata, idnatmut, libnatmut, codservch, refdoc, datemut, anneemut, moismut,
    coddep
FROM sale_heads
LEFT JOIN sale_natures ON libnatmut = nature_mutation
