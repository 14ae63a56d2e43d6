-- Every earlier sale of the same kind, by distance.
WITH sales AS (SELECT * FROM dwelling_prices JOIN parcel_geometry USING (idpar)),
candidates AS (
    SELECT sale.idmutinvar, other.idmutinvar AS comparable, other.datemut, other.price_m2,
        sqrt((sale.x - other.x) ^ 2 + (sale.y - other.y) ^ 2) AS distance
    FROM sales sale
    JOIN sales other USING (kind, srid)
    WHERE sale.datemut - other.datemut BETWEEN 1 AND 730 AND distance <= 500
)
SELECT idmutinvar,
    (row_number() OVER (PARTITION BY idmutinvar ORDER BY distance, datemut DESC, comparable))::INT
        AS place,
    comparable, distance, price_m2
FROM candidates
QUALIFY place <= 5
