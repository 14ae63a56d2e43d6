"""Consecutive row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deedworks.operators.concurrency import map_concurrently
from deedworks.operators.joins import null_safe_join
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import COMPACT_CODEC, stage, stage_with_metrics

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_ROW_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(_slot, {_ROW_BITS}))"
_ROW_OFFSET_EXPR = f"(_slot & {(1 << _ROW_BITS) - 1})"


def assign_sorted_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, first: int = 1
) -> DataFrame:
    """Sort and stage ``df``, adding row numbers in ``output_col`` starting at ``first``.

    The sort is range-partitioned. If ``order_by`` has no ties, the numbers are deterministic and depend
    only on the data.
    """
    return assign_row_numbers(df.orderBy(*order_by), output_col, first)


def assign_row_numbers(
    df: DataFrame, output_col: str, first: int = 1, codec: str | None = None
) -> DataFrame:
    """Stage ``df`` and number its rows in their current order by joining each partition's start offset."""
    staged_df, metrics = stage_with_metrics(
        df.selectExpr("*", "monotonically_increasing_id() AS _slot"),
        output_col,
        codec,
        last_range=f"coalesce(max({_PARTITION_ID_EXPR}), 0)",
    )
    if not metrics["last_range"]:
        return staged_df.selectExpr(
            "* EXCEPT (_slot)", f"{first}L + _slot AS {output_col}"
        )
    staged_df = staged_df.withColumn("_range", expr(_PARTITION_ID_EXPR))
    counts_df = staged_df.groupBy("_range").count().coalesce(1)
    offsets_df = counts_df.selectExpr(
        "_range", f"{first}L + sum(count) OVER (ORDER BY _range) - count AS _start"
    )
    # Grouping tells Spark that the join key is unique, so it can eliminate the join when the row number is unused.
    offsets_df = (
        stage(offsets_df, "ranges")
        .coalesce(1)
        .groupBy("_range")
        .agg(F.max("_start").alias("_start"))
    )
    joined_df = staged_df.join(broadcast_if_small(offsets_df), "_range", "left")
    return joined_df.selectExpr(
        "* EXCEPT (_range, _slot, _start)",
        f"_start + {_ROW_OFFSET_EXPR} AS {output_col}",
    )


def with_dense_ids(df: DataFrame, **keys: Sequence[str]) -> DataFrame:
    """Add one ID column per keyword argument, numbering the distinct values of its key columns from 1.

    Only distinct keys are sorted, so key skew does not affect the sort. When a key is a subset of a longer
    key, its IDs are joined to the longer key's ID table first, which reduces the number of joins against ``df``.
    """

    def build_id_table(name: str) -> DataFrame:
        return assign_row_numbers(
            df.select(*keys[name]).distinct().orderBy(*keys[name]),
            name,
            codec=COMPACT_CODEC,
        )

    output_cols = [*df.columns, *keys]
    id_tables = map_concurrently(df.sparkSession, keys, build_id_table)
    id_cols = sorted(keys, key=lambda name: len(keys[name]))
    for name in id_cols:
        if superset_name := next(
            (other for other in id_cols if set(keys[name]) < set(keys[other])), None
        ):
            id_tables[superset_name] = null_safe_join(
                id_tables[superset_name], id_tables[name], keys[name]
            )
        else:
            df = null_safe_join(df, id_tables[name], keys[name])
    return df.select(*output_cols)
