"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated independently and written as an immutable snapshot: its distinct contents bucketed
by digest, plus binary fuse filters over the digests. Digests from later batches are probed against the filters,
and only the positives are joined to the stored buckets for a byte-for-byte comparison. Stored text is
never shuffled again.

The *content* of a text is the text with all ASCII whitespace removed.
"""

import json
import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.documents import ROW_KEY, salted_left_join, select_texts
from deedworks.llm.fuse_filter import FuseFilter
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.buckets import read_buckets, write_buckets
from deedworks.operators.joins import union_all
from deedworks.operators.staging import new_scratch_path, stage
from deedworks.sources.filesystem import Folder, escape_glob

KEYS_PER_FILTER = 1 << 19

_ENTRY_SCHEMA = """digest binary, content binary, copies bigint,
    best struct<rank: int, no_id: boolean, doc_id: bigint, row_key: string>"""
_FILTER_SCHEMA = "shard int, seed int, segment_length int, cells binary"
_MANIFEST = "snapshot.json"

# Among duplicates, the row with the smallest sort key is kept: most code points, then smallest id, null ids last.
_DEDUP_SORT_KEY = f"struct(-length(text) AS rank, doc_id IS NULL AS no_id, doc_id, {ROW_KEY} AS row_key)"
_RESULT_COLUMNS = (
    "doc_id",
    "best.doc_id AS keep_id",
    "group_size",
    "row_key = best.row_key AS kept",
    "digest",
    "row_key",
)


def _with_content_digest(docs: DataFrame) -> DataFrame:
    content_expr = "text"
    for whitespace_char in " \t\n\v\f\r":
        content_expr = f"replace({content_expr}, chr({ord(whitespace_char)}))"
    stripped = select_texts(docs).selectExpr("*", f"binary({content_expr}) AS content")
    return stripped.selectExpr("*", "unhex(sha2(content, 256)) AS digest")


class Snapshot:
    """The distinct contents of one batch, stored in an immutable directory."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
        self.shards: int = manifest["shards"]
        self.entries = read_buckets(
            spark, f"{path}/entries", _ENTRY_SCHEMA, "digest", manifest["buckets"]
        )
        self.filters = spark.read.schema(_FILTER_SCHEMA).parquet(
            escape_glob(f"{path}/filters")
        )

    @classmethod
    def write(cls, batch: DataFrame, path: str) -> "Snapshot":
        """Group ``batch`` by SHA-256 and write it to a new directory. The manifest is written last to commit it."""
        spark = batch.sparkSession
        if Folder(spark, path).find_last("*"):
            raise FileExistsError(path)
        grouped = _with_content_digest(batch).groupBy("digest")
        entries = grouped.agg(
            *aliased_exprs(
                content="first(content)",
                copies="count(*)",
                best=f"min({_DEDUP_SORT_KEY})",
            )
        )
        num_buckets = write_buckets(entries, "digest", f"{path}/entries")
        digests = read_buckets(
            spark, f"{path}/entries", _ENTRY_SCHEMA, "digest", num_buckets
        ).select("digest")
        num_shards = max(num_buckets, math.ceil(digests.count() / KEYS_PER_FILTER))
        filters = (
            _assign_shards(digests, num_shards)
            .drop("digest")
            .groupBy("shard")
            .applyInArrow(_build_filter, _FILTER_SCHEMA)
        )
        filters.write.parquet(f"{path}/filters")
        Folder(spark, path).create_text(
            _MANIFEST, json.dumps({"buckets": num_buckets, "shards": num_shards})
        )
        return cls(spark, path)

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return the ``digest`` of each incoming entry that passes this snapshot's filters, false positives included.

        Digests are shuffled to their filter's shard. If the incoming batch is larger than this snapshot, the
        filters are replicated so that no task receives more digests than a filter's capacity.
        """
        num_probe_shards = self.shards * math.ceil(incoming.shards / self.shards)
        filters = self.filters.withColumn(
            "shard",
            expr(f"explode(sequence(shard, {num_probe_shards - 1}, {self.shards}))"),
        )
        probes = _assign_shards(incoming.entries, num_probe_shards).groupBy("shard")
        return probes.cogroup(filters.groupBy("shard")).applyInArrow(
            _probe_filter, "digest binary"
        )

    def holds(self, incoming: "Snapshot") -> DataFrame:
        """Return the ``digest`` of each incoming entry whose content matches a stored entry byte for byte."""
        positives = incoming.entries.join(self.screen(incoming), "digest", "semi")
        candidates = positives.selectExpr("digest", "content AS offered")
        # Avoid an equality predicate: Spark would make the contents join keys, which defeats the bucketing.
        content_matches = (
            "length(offered) <= length(content) AND startswith(offered, content)"
        )
        return (
            candidates.join(self.entries.hint("merge"), "digest")
            .filter(content_matches)
            .select("digest")
        )


def find_duplicate_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the global ``best`` row and ``group_size`` for each ``snapshot`` (list index) and ``digest``."""
    entry_dfs = []
    for index, snapshot in enumerate(snapshots):
        occurrences = [snapshot.entries.selectExpr("digest", f"{index} AS origin")] + [
            earlier.holds(snapshot).selectExpr("digest", f"{earlier_index} AS origin")
            for earlier_index, earlier in enumerate(snapshots[:index])
        ]
        origins = (
            union_all(occurrences)
            .groupBy("digest")
            .agg(*aliased_exprs(origin="min(origin)"))
        )
        entries = snapshot.entries.selectExpr(
            f"{index} AS snapshot", "digest", "copies", "best"
        )
        entry_dfs.append(entries.join(origins, "digest"))
    # Each window partition has at most one entry per snapshot.
    window = "OVER (PARTITION BY origin, digest)"
    return stage(union_all(entry_dfs), "origins").selectExpr(
        "snapshot",
        "digest",
        f"min(best) {window} AS best",
        f"sum(copies) {window} AS group_size",
    )


@with_scratch_cleanup
def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, history: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, content ``digest`` and ``row_key`` per input row.

    The input is processed in ``batches`` equal-sized parts to reduce peak shuffle space. Duplicate groups
    also span the stored snapshots in ``history``. Within a group, the row with the most code points is kept,
    with ties broken by smallest id, nulls last. Null, empty and whitespace-only texts form one group.
    Identical rows each count towards ``group_size`` and get the same result.
    """
    spark = docs.sparkSession
    batch_index_expr = f"int({len(history)} + pmod(xxhash64(doc_id), {batches}))"
    snapshots = [*history] + [
        Snapshot.write(
            select_texts(docs).filter(f"{batch_index_expr} = {index}"),
            new_scratch_path(spark, "snapshot"),
        )
        for index in range(len(history), len(history) + batches)
    ]
    digests = _with_content_digest(docs).selectExpr(
        "doc_id", f"{ROW_KEY} AS row_key", f"{batch_index_expr} AS snapshot", "digest"
    )
    joined = salted_left_join(
        stage(digests, "digests"),
        find_duplicate_groups(snapshots),
        ["snapshot", "digest"],
        "row_key",
    )
    return joined.selectExpr(*_RESULT_COLUMNS)


@with_scratch_cleanup
def deduplicate_batch(batch: DataFrame, archive: str, number: int) -> DataFrame:
    """Deduplicate ``batch`` against the batches in ``archive`` with a lower ``number``, and save its snapshot there.

    Output and edge cases match ``find_exact_duplicates``, plus a ``seen_before`` column that flags content
    found in an earlier batch. The rows that are new to the corpus are therefore ``kept AND NOT seen_before``.
    Each earlier snapshot is probed once, and earlier snapshots are never compared with each other.

    ``number`` starts at 0 and must always identify the same rows, like a streaming batch id. Reprocessing is
    idempotent: the batch reuses its snapshot and gets the same results. Partially written snapshots are ignored.
    """
    if number < 0:
        raise ValueError(f"batches are numbered from 0, not {number}")
    spark = batch.sparkSession
    snapshot_paths = _list_snapshots(spark, archive)
    if number in snapshot_paths:
        current = Snapshot(spark, snapshot_paths[number])
    else:
        current = Snapshot.write(batch, f"{archive}/batch-{number}-{uuid.uuid4().hex}")
    occurrences = [
        current.entries.selectExpr("digest", "copies", "best", "false AS seen_before")
    ]
    for earlier in (
        Snapshot(spark, path)
        for batch_number, path in snapshot_paths.items()
        if batch_number < number
    ):
        matched = earlier.entries.join(earlier.holds(current), "digest", "semi")
        occurrences.append(
            matched.selectExpr("digest", "copies", "best", "true AS seen_before")
        )
    aggregations = aliased_exprs(
        best="min(best)", group_size="sum(copies)", seen_before="bool_or(seen_before)"
    )
    groups = stage(
        union_all(occurrences).groupBy("digest").agg(*aggregations), "groups"
    )
    digests = stage(
        _with_content_digest(batch).selectExpr(
            "doc_id", f"{ROW_KEY} AS row_key", "digest"
        ),
        "digests",
    )
    return salted_left_join(digests, groups, ["digest"], "row_key").selectExpr(
        *_RESULT_COLUMNS, "seen_before"
    )


def _list_snapshots(spark: SparkSession, archive: str) -> dict[int, str]:
    """Return the path of each committed snapshot, keyed by batch number."""
    dir_names = (
        manifest.split("/")[0]
        for manifest in Folder(spark, archive).find(f"batch-*/{_MANIFEST}")
    )
    return {int(name.split("-")[1]): f"{archive}/{name}" for name in dir_names}


def _assign_shards(entries: DataFrame, num_shards: int) -> DataFrame:
    keyed = entries.selectExpr("digest", "xxhash64(digest) AS key")
    return keyed.selectExpr(f"int(pmod(key, {num_shards})) AS shard", "digest", "key")


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_positive = np.zeros(len(probes), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
        )
        is_positive |= fuse_filter.may_contain(probes["key"].to_numpy().view(np.uint64))
    return probes.select(["digest"]).filter(is_positive)
