-- Every month of each series against the sales of the twelve months up to it.
WITH sales AS (
    SELECT coddep, kind, date_trunc('month', datemut)::DATE AS sold, price_m2 FROM dwelling_prices
), months AS (
    SELECT coddep, kind,
        unnest(generate_series(min(sold), max(sold), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales
    GROUP BY coddep, kind
), windows AS (
    SELECT months.*, count(*) FILTER (sold = month_start) AS n_month, count(sold) AS n_12m,
        median(price_m2) AS median_12m
    FROM months
    LEFT JOIN sales ON sales.coddep = months.coddep AND sales.kind = months.kind
        AND sold BETWEEN month_start - INTERVAL 11 MONTH AND month_start
    GROUP BY ALL
)
SELECT *,
    median_12m / lag(median_12m, 12) OVER (PARTITION BY coddep, kind ORDER BY month_start)
        AS year_ratio
FROM windows
