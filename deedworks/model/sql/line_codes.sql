-- Padded administrative codes and the identifiers built from them.
WITH padded AS (
    SELECT *,
        code_departement LIKE '97_' AS overseas,
        CASE WHEN overseas THEN code_departement ELSE lpad(code_departement, 2, '0') END AS coddep,
        lpad(coalesce(code_commune, ''), CASE WHEN NOT overseas THEN 3 ELSE 2 END, '0') AS codcomm,
        lpad(coalesce(prefixe_de_section, ''), 3, '0') AS prefsect,
        lpad(coalesce(section, ''), 2, '0') AS nosect,
        lpad(coalesce(no_plan, ''), 4, '0') AS noplan
    FROM deed_lines
)
SELECT file_name, no_ligne, coddep, codcomm, prefsect, nosect, noplan,
    coddep || codcomm AS codinsee,
    coddep || codcomm || prefsect || nosect || noplan AS idpar,
    lpad(code_postal, 5, '0') AS codepostal,
    coddep || CASE
        WHEN prefsect = '000' THEN codcomm
        WHEN overseas AND length(prefixe_de_section) >= 2 THEN right(prefixe_de_section, 2)
        WHEN overseas THEN '00'
        ELSE prefsect
    END || lpad(identifiant_local, 7, '0') AS idloc_reel
FROM padded
