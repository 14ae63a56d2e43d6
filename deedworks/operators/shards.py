"""Repartition rows once so that later aggregations, joins and writes need no further shuffle.

Hash partitioning spreads every department across all tasks, so the result must be shuffled again before it is
written. A shard instead holds all rows for its keys and spans few departments. Sharded rows have a ``shard``
column, and operations that include it in their keys preserve the partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deedworks.functions.expressions import sql_literal

SHARD_COLUMN = "shard"
SHARD_ROWS = 1 << 18

# A key with more rows than this is too skewed to process in a single task.
HOT_KEY_ROWS = 1 << 19

_MIN_SHARD_ROWS = 1 << 13
_NUM_PROBES = 256


def get_shard_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys``, plus the shard column if ``df`` is sharded. ``keys`` must include the sharding key."""
    return [*keys, SHARD_COLUMN] if SHARD_COLUMN in df.columns else list(keys)


@dataclass(frozen=True)
class Shards:
    """A partitioning into ``count`` similarly sized shards; ``number`` is the SQL expression for the shard ID.

    If ``count`` is 0, rows stay unsharded and each operation does its own shuffle, which splits hot keys.
    Sharding affects only partitioning, never the result.
    """

    count: int = 0
    number: str = ""

    @classmethod
    def by_department(
        cls, df: DataFrame, department: str, key: str, weight: int = 1
    ) -> "Shards":
        """Plan shards for a ``key`` that determines ``department``; sharding is disabled if ``df`` has a hot key.

        Each row counts ``weight`` times towards the shard size, to account for unusually wide rows.
        """
        code_expr = f"coalesce({department}, '')"
        hash_expr = f"xxhash64({key})"
        buckets_df = df.groupBy(
            expr(f"{code_expr} AS code"), expr(f"pmod({hash_expr}, {_NUM_PROBES})")
        ).count()
        department_stats = (
            buckets_df.groupBy("code").agg(F.sum("count"), F.max("count")).collect()
        )
        if any(
            max_bucket_size - size / _NUM_PROBES > HOT_KEY_ROWS
            for _, size, max_bucket_size in department_stats
        ):
            return cls()
        sizes = {code: size for code, size, _ in sorted(department_stats)} or {"": 1}
        offset_expr, size_expr = (
            f"map({', '.join(f'{sql_literal(code)}, {value}L' for code, value in zip(sizes, values))})[{code_expr}]"
            for values in (accumulate(sizes.values(), initial=0), sizes.values())
        )
        total_rows = sum(sizes.values())
        return cls._cut(
            df,
            total_rows * weight,
            f"{offset_expr} + pmod({hash_expr}, {size_expr})",
            total_rows,
        )

    @classmethod
    def by_key(cls, df: DataFrame, key: str) -> "Shards":
        """Plan shards like ``by_department``, for output that is not partitioned by department."""
        return cls.by_department(df, "''", key)

    @classmethod
    def by_range(cls, df: DataFrame, key: str) -> "Shards":
        """Plan shards over ranges of the integer ID ``key``, which must have been assigned in department order.

        The shards are half the usual size to leave room for rows that reference these IDs.
        """
        total_rows, min_id, max_id = df.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        return cls._cut(
            df,
            2 * total_rows,
            f"{key} - {min_id or 0}L",
            (max_id or 0) - (min_id or 0) + 1,
        )

    @classmethod
    def _cut(
        cls, df: DataFrame, weighted_rows: int, position_expr: str, span: int
    ) -> "Shards":
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            1,
            ceil(weighted_rows / SHARD_ROWS),
            min(parallelism, weighted_rows // _MIN_SHARD_ROWS),
        )
        return cls(
            num_shards,
            f"coalesce(int(({position_expr}) div {ceil(span / num_shards)}), 0)",
        )

    def deal(self, df: DataFrame, shard_expr: str | None = None) -> DataFrame:
        """Repartition ``df`` by shard ID, using ``shard_expr`` instead of the default expression if given."""
        df = df.drop(SHARD_COLUMN)
        if not self.count:
            return df
        return df.selectExpr(
            "*", f"{shard_expr or self.number} AS {SHARD_COLUMN}"
        ).repartitionById(self.count, SHARD_COLUMN)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for a write partitioned by department: drop the shard column, or rebalance if unsharded."""
        return df.drop(SHARD_COLUMN) if self.count else df.hint("rebalance", "coddep")
