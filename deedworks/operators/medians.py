"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.joins import null_safe_join

SKETCH_ACCURACY = 20_000


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
    **aggregates: str,
) -> DataFrame:
    """Return one row per group with the exact median of ``value`` and any other ``aggregates``.

    Spark's built-in median collects every distinct value of a group in one task. To limit that, a
    quantile sketch first finds bounds guaranteed to contain the median. Clamping to them preserves the
    median but leaves at most six in every ``accuracy`` values distinct, so map-side aggregation reduces
    the rest to counts. ``rows`` is read twice, so it should be staged.
    """
    margin = 2 / accuracy
    bounds_expr = f"percentile_approx(double({value}), array({0.5 - margin}, {0.5 + margin}), {accuracy})"
    bounds_df = rows.groupBy(*keys).agg(*aliased_exprs(_bounds=bounds_expr))
    clamped_expr = f"if({value} IS NULL, NULL, least(greatest(double({value}), _bounds[0]), _bounds[1]))"
    agg_exprs = aliased_exprs(**aggregates, **{output_col: f"median({clamped_expr})"})
    return null_safe_join(rows, bounds_df, keys).groupBy(*keys).agg(*agg_exprs)
