"""Hash-bucketed tables that can be joined repeatedly while shuffling only the other side."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from deedworks.functions.expressions import sql_literal, aliased_exprs
from deedworks.operators.joins import null_safe_join
from deedworks.operators.sizes import broadcast_if_small, is_small
from deedworks.operators.staging import new_scratch_path, stage

ROWS_PER_SALT = 1 << 18

_SAMPLES_PER_SALT = 64


class SharedLookup:
    """A staged lookup table with unique ``keys``, prepared once for reuse across several joins.

    The table is broadcast if its files are small, and bucketed otherwise. Adaptive execution can't split a
    skewed key in a bucketed join, so such keys are salted up front: a key is replicated once per ``ROWS_PER_SALT``
    matching rows in ``uses``. Counts are estimated from a sample, which affects partitioning but never the result.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], uses: DataFrame):
        self._keys, self._crowded = list(keys), None
        if is_small(lookup_df):
            self._table = broadcast(lookup_df)
            return
        sampled = uses.sample(
            min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0), seed=0
        ).groupBy(*keys)
        salt_counts = sampled.agg(
            *aliased_exprs(
                _salts=f"count(*) div {min(_SAMPLES_PER_SALT, ROWS_PER_SALT)}"
            )
        )
        self._crowded = broadcast_if_small(
            stage(salt_counts.filter("_salts > 1"), "crowded")
        )
        replicated = self._placed(
            lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        ).drop(*keys)
        num_buckets = _get_bucket_count(lookup_df.sparkSession)
        self._table = stage_buckets(
            replicated.repartition(num_buckets, "_place"), "_place", num_buckets
        ).hint("merge")

    def attach(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``columns`` from the lookup table to ``df`` with a null-safe left join."""
        if self._crowded is None:
            return null_safe_join(
                df, self._table.selectExpr(*self._keys, *columns), self._keys
            )
        salted = self._placed(df, "if(_salts IS NULL, 0L, pmod(xxhash64(*), _salts))")
        return salted.join(
            self._table.selectExpr("_place", *columns), "_place", "left"
        ).drop("_place")

    def _placed(self, df: DataFrame, salt_expr: str) -> DataFrame:
        """Add the salted join key ``_place``, a struct of the keys and salt for which plain equality is null-safe."""
        salted = null_safe_join(df, self._crowded, self._keys).selectExpr(
            "*", f"{salt_expr} AS _salt"
        )
        return salted.selectExpr(
            "* EXCEPT (_salts, _salt)",
            f"struct({', '.join(self._keys)}, _salt) AS _place",
        )


def stage_buckets(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df``, already partitioned by ``key``, as a bucketed table so Spark retains its partitioning."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "buckets")
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    return read_buckets(
        spark, path, schema, key, write_buckets(df, key, path, num_buckets)
    )


def write_buckets(
    df: DataFrame, key: str, path: str, num_buckets: int | None = None
) -> int:
    """Write ``df``, already partitioned by ``key``, as bucketed Parquet and return the bucket count.

    Defaults to one bucket per shuffle partition, so the existing partitions align with the buckets.
    """
    spark = df.sparkSession
    table_name = _generate_table_name()
    num_buckets = num_buckets or _get_bucket_count(spark)
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path, compression="zstd"
    )
    spark.sql(f"DROP TABLE {table_name}")
    return num_buckets


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read data written by ``write_buckets``; a join on ``key`` shuffles only the other side.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it
    after the plan is resolved does not delete the files.
    """
    table_name = _generate_table_name()
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet"
        f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {sql_literal(path)}"
    )
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _generate_table_name() -> str:
    return f"buckets_{uuid.uuid4().hex}"
