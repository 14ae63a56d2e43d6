"""Compute token counts once per text and tokenizer, and cache them for later runs.

The cache is an append-only Parquet table of (``tokenizer``, ``digest``, ``n_tokens``). It is
partitioned by tokenizer version, so changing the vocabulary or the library never gives stale counts.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import split_batches
from deedworks.llm.distinct_texts import TEXT_DIGEST
from deedworks.llm.documents import ROW_KEY, salted_left_join, select_texts
from deedworks.llm.tokenizing import Encoder
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.staging import stage, stage_with_metrics
from deedworks.sources.filesystem import Folder, escape_glob

_COUNT_SCHEMA = "digest binary, n_tokens bigint"


@with_scratch_cleanup
def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` (cache hit) flag for each input row.

    Counts match the ``tokenizers`` library's for the whole text, without added special tokens. Cache
    misses are deduplicated, encoded, and their counts appended to ``cache_dir``. Cache hits are never
    encoded, but are shuffled once if there are too many misses for a broadcast join. Null text is
    treated as empty, with zero tokens; no other normalisation is applied, since it could change a count.
    Null ids are kept, and duplicate rows each get their count.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    cache_path = f"{cache_dir}/tokenizer={tokenizer_version(definition)}"
    texts = select_texts(docs).selectExpr("*", f"{ROW_KEY} AS row_key")
    row_digests = stage(
        texts.selectExpr(
            "doc_id",
            "row_key",
            f"{TEXT_DIGEST} AS digest",
            "bigint(octet_length(text)) AS n_bytes",
        ),
        "digests",
    )
    distinct_digests = row_digests.groupBy("digest").agg(
        *aliased_exprs(row_key="min(row_key)")
    )
    misses, metrics = stage_with_metrics(
        distinct_digests.join(_read_cached_counts(spark, cache_path), "digest", "anti"),
        "misses",
        misses="count(*)",
    )
    if metrics["misses"]:
        uncached_texts = (
            texts.join(misses, "row_key")
            .dropDuplicates(["row_key"])
            .select("digest", "text")
        )
        count_fn = partial(_count_partition, spark.sparkContext.broadcast(definition))
        uncached_texts.mapInArrow(count_fn, _COUNT_SCHEMA).write.parquet(
            cache_path, mode="append"
        )

    # Deduplicate the cache, since concurrent jobs may have appended the same digest.
    counts = (
        _read_cached_counts(spark, cache_path)
        .groupBy("digest")
        .agg(*aliased_exprs(n_tokens="min(n_tokens)"))
    )
    counts = counts.join(
        misses.selectExpr("digest", "true AS missed"), "digest", "left"
    )
    return salted_left_join(
        row_digests.drop("row_key"), counts, ["digest"], "doc_id"
    ).selectExpr("doc_id", "n_bytes", "n_tokens", "missed IS NULL AS cached")


def tokenizer_version(definition: str) -> str:
    """Return a hash of everything that affects token counts: the tokenizer definition and library version."""
    return hashlib.sha256(
        f"{tokenizers.__version__}\n{definition}".encode()
    ).hexdigest()


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if Folder(spark, cache_path).find_last("*.parquet"):
        return spark.read.schema(_COUNT_SCHEMA).parquet(escape_glob(cache_path))
    return spark.sql("SELECT X'' AS digest, 0L AS n_tokens LIMIT 0")


def _count_partition(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, 4 << 20):
        encoder = encoder or Encoder(definition.value)
        _, bounds = encoder.encode(batch["text"])
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": np.diff(bounds)})
