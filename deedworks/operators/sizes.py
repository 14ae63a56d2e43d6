"""Size estimates and broadcast decisions based on a DataFrame's source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 8 << 20


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``; a source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the files of a stored or staged table are within the broadcast threshold."""
    return estimate_source_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or staged table if its files are small; otherwise return it unchanged.

    Lookup tables and per-file summaries are joined on the most skewed keys, so these joins should not
    depend on the session's auto-broadcast setting.
    """
    return broadcast(df) if is_small(df) else df
