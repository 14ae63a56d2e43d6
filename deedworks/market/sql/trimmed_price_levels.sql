-- Each market's list of log prices is trimmed for as long as that shortens it.
WITH RECURSIVE trims AS (
    SELECT coddep, kind, anneemut, count(*) AS n_sales, 0 AS n_rounds, list(ln(price_m2)) AS kept
    FROM dwelling_prices
    GROUP BY coddep, kind, anneemut
    UNION ALL
    SELECT coddep, kind, anneemut, n_sales, n_rounds + 1, fewer
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * deviation + 1e-9] AS fewer
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM trims)
    )
    WHERE len(fewer) < len(kept)
)
SELECT coddep, kind, anneemut, n_sales, len(kept) AS n_kept, n_rounds,
    exp(list_avg(kept)) AS price_level
FROM trims
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY coddep, kind, anneemut)
