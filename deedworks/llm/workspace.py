"""Scratch storage management for multi-phase operators."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from deedworks.operators.staging import new_scratch_path, scratch_scope
from deedworks.sources.filesystem import escape_glob

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_operator_counts: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}


def with_scratch_cleanup(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to run eagerly and keep only its staged result on disk.

    Each phase ends by writing a staged table, so Spark can delete its shuffle files immediately. This
    limits disk usage to one phase at a time, and losing an executor only recomputes the current phase.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        path = new_scratch_path(spark, "result")
        with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
            result = operator(*args, **kwargs)
            result.write.parquet(path, compression="zstd")
        return spark.read.schema(result.schema).parquet(escape_glob(path))

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the session's last active operator exits."""
    with _lock:
        _original_cleanup_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP))
        _active_operator_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            _active_operator_counts[spark] -= 1
            if not _active_operator_counts[spark]:
                del _active_operator_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _original_cleanup_settings.pop(spark))
