-- Clauses with two or more prices.
WITH marked AS (
    SELECT *, batch = min(batch) OVER (PARTITION BY idmutinvar, no_disposition) AS is_first
    FROM loaded_lines
)
SELECT idmutinvar, no_disposition, count(DISTINCT price) AS n_prices, min(price) AS min_price,
    max(price) AS max_price, first(price ORDER BY seq) AS loaded_price,
    count(DISTINCT file_name) AS n_files, count(DISTINCT price) FILTER (is_first) > 1 AS in_first_batch
FROM marked
GROUP BY ALL
HAVING n_prices > 1
