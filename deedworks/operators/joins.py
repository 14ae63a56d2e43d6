"""Joins on natural keys that may be nullable or skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedworks.operators.shards import SHARD_COLUMN


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` and ``right`` on ``keys`` using null-safe equality.

    Null-safe keys also force a separate shuffle on each side, which adaptive execution needs to split
    a skewed key. Otherwise it skips skew handling when ``right`` comes directly from an aggregation on
    the same keys, the usual case here. If both sides share the same shards, they are joined per shard.
    """
    operators = dict.fromkeys(keys, "<=>")
    if SHARD_COLUMN in right.columns and SHARD_COLUMN in left.columns:
        operators[SHARD_COLUMN] = "="
    right_aliases = {key: f"_other_{key}" for key in operators}
    condition = expr(
        " AND ".join(
            f"{key} {operators[key]} {alias}" for key, alias in right_aliases.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys exist in ``right``, tolerating skew on either side."""
    return null_safe_join(left, right.selectExpr(*keys).distinct(), keys, "semi")


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``existing_df``, which is usually much larger.

    An anti join can only broadcast its right side. Pre-filtering ``existing_df`` to the keys in ``df``
    lets Spark broadcast a small incoming batch instead of shuffling the whole existing table.
    """
    return null_safe_join(
        df, semi_join(existing_df.selectExpr(*keys), df, keys).distinct(), keys, "anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
