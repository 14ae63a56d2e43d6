"""Spark session creation and configuration helpers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only tune performance; every job also runs on a default session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A model build compiles far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing one folder per department on the driver is faster than starting a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Under ``spark-submit``, set ``master`` on the command line instead."""
    builder = SparkSession.builder.appName("deedworks").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
