"""Operators that add per-group aggregates and row numbers to every row, for groups of any size.

``WindowGroupStrategy`` and ``PartialAggGroupStrategy`` produce the same results. Callers can
therefore use cheap window functions for most rows and reserve the slower strategy, which never
shuffles a whole group into one task, for oversized groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage


def over_clause(
    keys: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window partitioned by ``keys``."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def over_preceding_rows(keys: Sequence[str], order_by: str) -> str:
    """Build an ``OVER`` clause covering all preceding rows in the group, excluding the current row."""
    return over_clause(
        keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def over_cumulative_rows(keys: Sequence[str], order_by: str) -> str:
    """Build an ``OVER`` clause covering all preceding rows in the group and the current row."""
    return over_clause(keys, order_by, "ROWS UNBOUNDED PRECEDING")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``place``.

    Spark also applies the limit map-side, so a skewed group is truncated before the shuffle.
    """
    ranked = df.selectExpr("*", f"row_number() {over_clause(keys, order_by)} AS place")
    return ranked.filter(f"place <= {n}")


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int
) -> DataFrame:
    """Distribute similarly sized groups evenly across partitions by the zero-based int ``group_id_col``.

    With about as many groups as tasks, hash partitioning would leave a third of the tasks idle and give
    others several times their share. A subsequent grouping by ``group_id_col`` needs no extra shuffle.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(num_groups, num_partitions), group_id_col)


class WindowGroupStrategy:
    """Group operations using window functions, for groups known to fit comfortably in one task."""

    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = over_clause(keys)
        return df.selectExpr(
            "*", *(f"{expr} {window} AS {name}" for name, expr in aggregates.items())
        )

    def number(
        self, df: DataFrame, keys: Sequence[str], position: str, output_col: str
    ) -> DataFrame:
        """Add a 1-based row number per group, ordered by ``position``, an integer unique within the group."""
        return df.selectExpr(
            "*", f"bigint(row_number() {over_clause(keys, position)}) AS {output_col}"
        )


@dataclass(frozen=True)
class PartialAggGroupStrategy:
    """Group operations using partial aggregation and joins; a task handles at most ``span`` positions of a group."""

    span: int

    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add group-level aggregates to each row."""
        df = stage(df, "large-groups")
        return null_safe_join(
            df, df.groupBy(*keys).agg(*aliased_exprs(**aggregates)), keys
        )

    def number(
        self, df: DataFrame, keys: Sequence[str], position: str, output_col: str
    ) -> DataFrame:
        """Add a 1-based row number per group, ordered by ``position``, an integer unique within the group."""
        indexed = self.total_before(df, keys, position, "1", output_col)
        return indexed.withColumn(output_col, indexed[output_col] + 1)

    def total_before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        value_expr: str,
        output_col: str,
    ) -> DataFrame:
        """Add the exclusive prefix sum of ``value_expr`` per group, combining per-slice sums with slice offsets."""
        slice_keys = [*keys, "_slice"]
        df = stage(
            df.selectExpr("*", f"{position} div {self.span} AS _slice"), "large-groups"
        )
        slice_totals = df.groupBy(*slice_keys).agg(
            *aliased_exprs(_total=f"sum({value_expr})")
        )
        offsets = slice_totals.selectExpr(
            *slice_keys, f"sum(_total) {over_preceding_rows(keys, '_slice')} AS _before"
        )
        local_sums = df.selectExpr(
            "*",
            f"sum({value_expr}) {over_preceding_rows(slice_keys, position)} AS _within",
        )
        return null_safe_join(local_sums, offsets, slice_keys).selectExpr(
            "* EXCEPT (_slice, _before, _within)",
            f"coalesce(_before, 0) + coalesce(_within, 0) AS {output_col}",
        )
