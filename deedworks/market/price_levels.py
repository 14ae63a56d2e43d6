"""Price per square metre statistics: trends, outliers, trimmed means and quantiles."""

from itertools import count

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.market.turnover import add_national_rows
from deedworks.operators.groups import over_clause
from deedworks.operators.joins import null_safe_join, union_all
from deedworks.operators.medians import compute_exact_medians
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage, stage_with_metrics

_SERIES_KEYS = ("coddep", "kind")
_MARKET_KEYS = ("coddep", "kind", "anneemut")
_LOCAL_MARKET_KEYS = ("codinsee", "kind", "anneemut")

_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def compute_rolling_trend(dwellings: DataFrame) -> DataFrame:
    """Compute the rolling 12-month sale count and exact median price per department, kind and month."""
    sales = stage(
        dwellings.selectExpr(*_SERIES_KEYS, "trunc(datemut, 'MM') AS sold", "price_m2"),
        "sales",
    )
    months = sales.groupBy(*_SERIES_KEYS).agg(
        *aliased_exprs(span="sequence(min(sold), max(sold), INTERVAL 1 MONTH)")
    )
    months = months.selectExpr(*_SERIES_KEYS, "explode(span) AS month_start")

    month_keys = [*_SERIES_KEYS, "month_start"]
    windowed_sales = sales.selectExpr(
        "*", "explode(sequence(0, 11)) AS age"
    ).selectExpr("*", "add_months(sold, age) AS month_start")
    rolling_stats = compute_exact_medians(
        windowed_sales,
        month_keys,
        "price_m2",
        "median_12m",
        n_month="count_if(age = 0)",
        n_12m="count(*)",
    )
    return months.join(rolling_stats, month_keys, "left").selectExpr(
        *month_keys,
        "coalesce(n_month, 0) AS n_month",
        "coalesce(n_12m, 0) AS n_12m",
        "median_12m",
        f"median_12m / lag(median_12m, 12) {over_clause(_SERIES_KEYS, 'month_start')} AS year_ratio",
    )


def find_price_outliers(
    dwellings: DataFrame, factor: float = 4.0, min_peers: int = 10
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their peer group's median.

    The peer group is the commune's sales of the same kind and year, falling back to the department's
    if there are fewer than ``min_peers``.
    """
    sales = stage(
        dwellings.select("idmutinvar", "price_m2", "codinsee", *_MARKET_KEYS), "sales"
    )

    def compute_peer_stats(
        group_keys: tuple[str, ...], basis: str, min_count: int
    ) -> DataFrame:
        medians = compute_exact_medians(
            sales, group_keys, "price_m2", "peer_median", n_peers="count(*)"
        )
        stats_expr = f"struct('{basis}' AS basis, n_peers, peer_median) AS {basis}"
        return medians.filter(f"n_peers >= {min_count}").selectExpr(
            *group_keys, stats_expr
        )

    with_peers = null_safe_join(
        sales,
        compute_peer_stats(_LOCAL_MARKET_KEYS, "commune", min_peers),
        _LOCAL_MARKET_KEYS,
    )
    with_peers = null_safe_join(
        with_peers, compute_peer_stats(_MARKET_KEYS, "department", 1), _MARKET_KEYS
    )
    with_ratio = with_peers.selectExpr(
        "*", "coalesce(commune, department) AS peers"
    ).selectExpr(
        "idmutinvar", "price_m2", "peers.*", "price_m2 / peers.peer_median AS ratio"
    )
    outliers = with_ratio.filter(
        f"round(ratio, 9) NOT BETWEEN {1 / factor}D AND {factor}D"
    )
    return outliers.selectExpr("*", "if(ratio < 1, 'low', 'high') AS side")


def compute_trimmed_means(dwellings: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each market's geometric mean price, sigma clipping the log prices until convergence.

    The retained sales always form a price interval, so the sales are never rewritten. Each iteration
    uses one aggregation to narrow the lower and upper bounds of the markets that have not converged.
    """
    sales = stage(
        dwellings.selectExpr(*_MARKET_KEYS, "ln(price_m2) AS level"), "levels"
    )
    agg_exprs = aliased_exprs(
        n_kept="count(*)",
        mean="avg(level)",
        reach=f"{num_stddevs}D * stddev_pop(level) + 1e-9",
        lowest="min(level)",
        highest="max(level)",
    )
    stats = (
        sales.groupBy(*_MARKET_KEYS)
        .agg(*agg_exprs)
        .selectExpr("*", "n_kept AS n_sales")
    )
    results = []
    for iteration in count():
        with_convergence = stats.selectExpr(
            "*", "greatest(highest - mean, mean - lowest) <= reach AS settled"
        )
        markets, metrics = stage_with_metrics(
            with_convergence, "markets", unsettled="count_if(NOT settled)"
        )
        results.append(
            markets.filter("settled").selectExpr(
                *_MARKET_KEYS,
                "n_sales",
                "n_kept",
                f"{iteration} AS n_rounds",
                "exp(mean) AS price_level",
            )
        )
        if not metrics["unsettled"]:
            break
        bounds = markets.filter("NOT settled").drop("n_kept")
        inliers = sales.join(broadcast_if_small(bounds), list(_MARKET_KEYS)).filter(
            "level BETWEEN lowest AND highest AND abs(level - mean) <= reach"
        )
        stats = inliers.groupBy(*_MARKET_KEYS, "n_sales").agg(*agg_exprs)
    return union_all(results)


def compute_price_quantiles(dwellings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate five quantiles per market and nationally, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles_expr = f"percentile_approx(price_m2, array({probabilities}), {accuracy})"
    markets = (
        add_national_rows(dwellings)
        .groupBy(*_MARKET_KEYS)
        .agg(*aliased_exprs(n_sales="count(*)", found=quantiles_expr))
    )
    return markets.selectExpr(
        *_MARKET_KEYS,
        "n_sales",
        *(f"found[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
    )
