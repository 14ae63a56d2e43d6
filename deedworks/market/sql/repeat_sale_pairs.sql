-- Each counted sale of a registry unit with the latest earlier one.
WITH counted AS (
    SELECT *
    FROM dwelling_prices
    WHERE idloc_reel IS NOT NULL
    QUALIFY idmutinvar = min(idmutinvar) OVER (PARTITION BY idloc_reel, datemut)
)
SELECT later.idmutinvar, later.idloc_reel, later.coddep, later.datemut, later.price,
    earlier.idmutinvar AS previous_sale, earlier.datemut AS previous_date,
    earlier.price AS previous_price, (later.datemut - earlier.datemut)::INT AS days_held,
    later.price::DOUBLE / earlier.price::DOUBLE AS price_ratio, later.area = earlier.area AS same_area
FROM counted later
ASOF JOIN counted earlier
    ON later.idloc_reel = earlier.idloc_reel AND later.datemut > earlier.datemut
