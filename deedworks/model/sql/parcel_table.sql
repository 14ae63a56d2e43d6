-- One row per parcel.
SELECT idpar, coddep, codcomm, prefsect, nosect, noplan
FROM loaded_lines
QUALIFY seq = min(seq) OVER (PARTITION BY idpar)
