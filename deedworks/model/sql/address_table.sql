-- One row per spelling of an address.
SELECT address_key AS idadrinvar, no_voie AS novoie, b_t_q AS btq, type_de_voie AS typvoie,
    code_voie AS codvoie, voie, codepostal, commune, coddep
FROM loaded_lines
QUALIFY seq = min(seq) OVER (PARTITION BY address_key)
