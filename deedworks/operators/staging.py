"""Materialize intermediate results in the cluster's shared checkpoint folder.

Staged results survive executor loss and truncate the lineage of long plans. They are stored as
Parquet, which allows downstream column pruning and gives the planner accurate size statistics.
"""

import re
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from deedworks.functions.expressions import aliased_exprs
from deedworks.sources.filesystem import Folder, escape_glob

# Codec for data dominated by hexadecimal fingerprints and coordinates, which Snappy compresses poorly.
COMPACT_CODEC = "zstd"

_OBSERVATION_SECONDS = 1.0

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        shared_path = get_shared_folder(spark)
        if shared_path not in _run_folders:
            folder = Folder(spark, shared_path)
            _run_folders[shared_path] = (
                f"{folder.path}/{folder.create_until_exit('deedworks')}"
            )
        return _run_folders[shared_path]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted when the enclosing scope (or, without one, the application) exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so long-running jobs don't accumulate scratch data."""
    folder = Folder(spark, _get_run_folder(spark))
    with folder.temporary("scope") as name:
        token = _scope_folder.set(f"{folder.path}/{name}")
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def stage_with_metrics(
    rows: DataFrame, label: str, codec: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute global aggregates in the same pass.

    Observed metrics arrive over Spark's listener bus, which can lag or drop events on a busy cluster.
    If they don't arrive before the timeout, they are recomputed from the staged data.
    """
    observation = Observation()
    agg_exprs = aliased_exprs(**aggregates)
    staged_df = stage(rows.observe(observation, *agg_exprs), label, codec)
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return staged_df, observation.get
        time.sleep(0.005)
    return staged_df, staged_df.agg(*agg_exprs).first().asDict()
