"""Estimate a dwelling's sale price from its features and location.

The log price per square metre is modelled as a linear function of the features plus a location
effect. The regression is fitted on within-commune differences, so expensive towns with many small
flats don't bias it. Location effects are medians, which are robust to nominal prices and data entry
errors, and the effect of a location with few sales is shrunk towards that of its parent location.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.joins import null_safe_join
from deedworks.operators.medians import compute_exact_medians
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage, stage_with_metrics

logger = logging.getLogger(__name__)

_FEATURE_EXPRS = {
    "is_flat": "double(kind = 'flat')",
    "log_area": "ln(area)",
    "rooms_known": "double(rooms IS NOT NULL)",
    "log_rooms": "ln(1 + greatest(rooms, 0))",
    "log_land": "ln(1 + greatest(land_area, 0))",
    "years": "unix_date(datemut) / 365.25D",
}
_LOG_PRICE = "ln(price_m2)"

# Location hierarchy below the national level, from coarsest to finest.
_LOCATION_COLUMNS = {"department": "coddep", "commune": "codinsee"}

# Shrinkage weight of the parent location's effect, as an equivalent number of sales.
_PRIOR_SALES = 1.0

# During training, log prices are clipped to within this distance of the commune median.
_MAX_DEVIATION = 1.0

# Estimated log prices are clipped to within this distance of the national level to keep extrapolation finite.
_MAX_PREMIUM = 7.0


def _clamp(expr: str, bound: float) -> str:
    return f"least(greatest({expr}, -{bound}), {bound})"


def _with_features(sales: DataFrame, feature_exprs: list[str]) -> DataFrame:
    return sales.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


@dataclass(frozen=True)
class Valuation:
    """A fitted valuation model: the feature regression and the effect (``levels``) of each location with a sale."""

    regression: LinearRegressionModel
    levels: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "Valuation":
        """Fit the model on staged dwelling sales that include land area. Requires at least one sale."""
        mean_exprs = {
            f"mean_{name}": f"avg({expr})" for name, expr in _FEATURE_EXPRS.items()
        }
        commune_stats = compute_exact_medians(
            sales, ["codinsee"], _LOG_PRICE, "typical", **mean_exprs
        )
        label_expr = _clamp(f"{_LOG_PRICE} - typical", _MAX_DEVIATION)
        centred = _with_features(
            null_safe_join(
                sales,
                broadcast_if_small(stage(commune_stats, "communes")),
                ["codinsee"],
            ),
            [
                f"round({expr} - mean_{name}, 9)"
                for name, expr in _FEATURE_EXPRS.items()
            ],
        )
        regression = LinearRegression(solver="normal", regParam=1e-3).fit(
            centred.selectExpr("features", f"{label_expr} AS label")
        )

        location_exprs = [
            "'nation', ''",
            *(f"'{scope}', {column}" for scope, column in _LOCATION_COLUMNS.items()),
        ]
        residuals = regression.transform(
            _with_features(sales, list(_FEATURE_EXPRS.values()))
        ).selectExpr(
            f"{_LOG_PRICE} - prediction AS adjusted",
            f"stack({len(location_exprs)}, {', '.join(location_exprs)}) AS (scope, place)",
        )
        levels = compute_exact_medians(
            residuals, ["scope", "place"], "adjusted", "median", n_sales="count(*)"
        )
        return cls(regression, levels)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        run_concurrently(
            self.levels.sparkSession,
            lambda: self.regression.save(f"{path}/traits"),
            lambda: self.levels.write.parquet(f"{path}/levels"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Valuation":
        """Load a saved model."""
        return cls(
            LinearRegressionModel.load(f"{path}/traits"),
            spark.read.parquet(f"{path}/levels"),
        )

    def estimate(self, dwellings: DataFrame) -> DataFrame:
        """Add each dwelling's price ``estimate``, rounded to the cent. The actual price is never used."""
        scored = self.regression.transform(
            _with_features(dwellings, list(_FEATURE_EXPRS.values()))
        )
        national_level = lit(self.levels.filter("scope = 'nation'").first().median)
        scored = scored.withColumns(
            {"national": national_level, "level": national_level}
        )
        shrinkage_expr = (
            f"(n_sales * median + {_PRIOR_SALES} * level) / (n_sales + {_PRIOR_SALES})"
        )
        for scope, column in _LOCATION_COLUMNS.items():
            levels = broadcast_if_small(
                self.levels.filter(f"scope = '{scope}'").drop("scope")
            )
            joined = null_safe_join(
                scored.selectExpr("*", f"{column} AS place"), levels, ["place"]
            )
            scored = joined.selectExpr(
                "* EXCEPT (place, n_sales, median, level)",
                f"coalesce({shrinkage_expr}, level) AS level",
            )
        log_price_expr = (
            f"national + {_clamp('level + prediction - national', _MAX_PREMIUM)}"
        )
        estimate_expr = (
            f"greatest(round(area * exp({log_price_expr}), 2), 0.01D) AS estimate"
        )
        return scored.selectExpr(*dwellings.columns, estimate_expr)


def with_baseline(dwellings: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``baseline`` estimate: area times the median training price per square metre for the dwelling type."""
    medians = compute_exact_medians(training, ["kind"], "price_m2", "usual")
    return null_safe_join(dwellings, medians, ["kind"]).selectExpr(
        "* EXCEPT (usual)", "area * usual AS baseline"
    )


def compute_median_errors(scored: DataFrame) -> DataFrame:
    """Compute the median absolute log error of the baseline and the estimate against the actual price."""
    unpivoted = scored.filter("baseline IS NOT NULL").selectExpr(
        "price",
        "stack(2, 'baseline', baseline, 'estimate', estimate) AS (method, value)",
    )
    return compute_exact_medians(
        unpivoted, ["method"], "abs(ln(value / price))", "error", n_sales="count(*)"
    )


def train_and_score_latest_year(dwellings: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the latest year, save the model, then reload it and score the latest year.

    Error metrics for the model and the baseline are logged and saved alongside the model.
    """
    sales, year_range = stage_with_metrics(
        dwellings, "dwellings", first="min(anneemut)", last="max(anneemut)"
    )
    if year_range["first"] == year_range["last"]:
        return sales.selectExpr(
            "*", "double(NULL) AS baseline", "double(NULL) AS estimate"
        )
    training = sales.filter(f"anneemut < {year_range['last']}")
    test = sales.filter(f"anneemut = {year_range['last']}")
    Valuation.fit(training).save(model_path)
    reloaded_model = Valuation.load(sales.sparkSession, model_path)
    scored = stage(reloaded_model.estimate(with_baseline(test, training)), "estimates")
    compute_median_errors(scored).write.parquet(f"{model_path}/errors")
    for row in sales.sparkSession.read.parquet(f"{model_path}/errors").collect():
        logger.info(
            "median error of the %s over %d sales: %.4f",
            row.method,
            row.n_sales,
            row.error,
        )
    return scored
