"""Append-only history tables for streaming jobs, sharded so that a batch reads only the partitions it needs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.sources.store import TableStore


def department_year_shard_expr(date_col: str) -> str:
    """Build a SQL shard key from the department and the year of ``date_col``; overseas departments share shards."""
    return f"concat(left(coddep, 2), '-', year({date_col}))"


def hash_bucket_expr(key: str, num_buckets: int = 64) -> str:
    """Build a SQL shard key that hashes ``key`` into ``num_buckets`` buckets."""
    return f"string(pmod(xxhash64({key}), {num_buckets}))"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, partitioned by the SQL expression ``shard`` and sorted by ``order`` on compaction.

    Related rows must have the same value for both. Shards are few, so a batch can collect its own to the driver.
    """

    name: str
    shard: str
    order: str

    def near(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Return the stored rows within the shards and ``order`` range covered by the staged ``df``."""
        if self.name not in store:
            return df.limit(0)
        bounds = aliased_exprs(
            shards=f"collect_set({self.shard})",
            low=f"min({self.order})",
            high=f"max({self.order})",
        )
        shards, low, high = df.agg(*bounds).first()
        stored = store.read(self.name)
        return stored.filter(
            stored.shard.isin(shards) & stored[self.order].between(low, high)
        ).drop("shard")

    def add(
        self, store: TableStore, df: DataFrame, gathered: bool = False
    ) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned by shard.
        """
        sharded = df.selectExpr("*", f"{self.shard} AS shard")
        store.append(self.name, sharded, divide_by="shard", gathered=gathered)
        return store.last_addition(self.name).drop("shard")

    def compact(self, store: TableStore) -> None:
        """Compact all appends into one sorted write, so that lookups open few files and skip most of the data."""
        store.replace(
            self.name, store.read(self.name), divide_by="shard", sort_by=[self.order]
        )
