-- Each sale counts under every ancestor of its type, in its department and nationally.
WITH scoped AS (
    SELECT unnest([coddep, 'ALL']) AS coddep, anneemut, codtypbien AS leaf, valeurfonc
    FROM sale_types
    JOIN sale_heads USING (idmutinvar)
    JOIN sale_prices USING (idmutinvar)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY coddep, anneemut) AS all_sales FROM scoped
)
SELECT coddep, anneemut, codtypbien, libtypbien, length(codtypbien)::INT AS depth,
    count(*) AS n_sales, sum(valeurfonc)::DECIMAL(28, 2) AS total_price,
    count(*) / any_value(all_sales) AS share
FROM counted
JOIN property_types ON starts_with(leaf, codtypbien)
GROUP BY ALL
