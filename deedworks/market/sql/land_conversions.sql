-- Moves between the states of a parcel on consecutive days of sale.
WITH days AS (
    SELECT idpar, datemut,
        CASE WHEN bool_or(built) THEN 'built'
             WHEN bool_or(nodcnt = 10) THEN 'plot'
             WHEN bool_or(nodcnt <= 6 OR nodcnt = 8) THEN 'open'
             ELSE 'other' END AS state
    FROM land_table
    JOIN sale_heads USING (idmutinvar)
    LEFT JOIN (SELECT DISTINCT idmutinvar, idpar, true AS built FROM unit_table)
        USING (idmutinvar, idpar)
    GROUP BY idpar, datemut
)
SELECT coddep, year(later.datemut)::INT AS anneemut, earlier.state AS from_state,
    later.state AS to_state, count(*) AS n_moves, count(DISTINCT later.idpar) AS n_parcels,
    avg(later.datemut - earlier.datemut) AS mean_days
FROM days later
ASOF JOIN days earlier ON later.idpar = earlier.idpar AND later.datemut > earlier.datemut
JOIN parcel_table ON parcel_table.idpar = later.idpar
GROUP BY ALL
