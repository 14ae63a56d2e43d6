-- The lines whose block no better-ranked file holds.
SELECT file_name, no_ligne, coddep, file_rank, block_start, idopendata, idmutinvar FROM loaded_lines
