-- Dwelling sales far from the median of their commune or department.
WITH compared AS (
    SELECT idmutinvar, price_m2,
        if(count(*) OVER near >= 10, 'commune', 'department') AS basis,
        if(count(*) OVER near >= 10, count(*) OVER near, count(*) OVER far) AS n_peers,
        if(count(*) OVER near >= 10, median(price_m2) OVER near, median(price_m2) OVER far)
            AS peer_median
    FROM dwelling_prices
    WINDOW near AS (PARTITION BY codinsee, kind, anneemut),
        far AS (PARTITION BY coddep, kind, anneemut)
)
SELECT *, price_m2 / peer_median AS ratio, if(ratio > 1, 'high', 'low') AS side
FROM compared
WHERE round(ratio, 9) < 0.25 OR round(ratio, 9) > 4
