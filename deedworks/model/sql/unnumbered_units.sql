-- Lines of units without a registry number, with the first line of the unit that each describes.
WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY file_name, block_start, no_disposition, idpar, land_key)
            AS land_lines,
        row_number() OVER (PARTITION BY file_name, block_start, no_disposition, idpar, land_key,
                           unit_key ORDER BY no_ligne) AS repeat_no
    FROM loaded_lines
    WHERE idloc_reel IS NULL AND unit_key <> '$$'
), grouped AS (
    SELECT *,
        list_reduce(list(DISTINCT land_lines) OVER parcel, lambda a, b: gcd(a, b)) AS land_gcd,
        count(DISTINCT unit_key) OVER parcel AS n_unit_keys
    FROM counted
    WINDOW parcel AS (PARTITION BY file_name, block_start, no_disposition, idpar)
)
SELECT *,
    min(no_ligne) OVER (PARTITION BY file_name, block_start, no_disposition, idpar, unit_key,
                        CASE WHEN land_gcd <> n_unit_keys THEN repeat_no END) AS unit_line
FROM grouped
