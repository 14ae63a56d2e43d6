"""Select documents that resemble a target distribution using importance resampling.

Two bag-of-hashed-n-gram models are fitted, one on the target and one on all raw text. A document's
importance weight is the ratio of its likelihoods under them. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement in proportion to their weights
(Xie et al., "Data selection for language models via importance resampling", 2023).

The features are word unigrams, word bigrams, and word-shape bigrams. Shapes let the models recognise
low-quality text made of out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, desc, expr, lit

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import GOLDEN_RATIO_64, WordBatch, mix64, split_batches
from deedworks.llm.documents import select_texts
from deedworks.operators.numbering import assign_sorted_row_numbers
from deedworks.operators.staging import stage_with_metrics

# Weights are normalised to a passage of this many n-grams so that document length does not dominate.
_PASSAGE_GRAMS = 256
# Pseudo-counts that keep the ratio of a low-count bucket near one.
_SMOOTHING = 20.0


@dataclass(frozen=True)
class ResamplingResult:
    """The result of resampling.

    ``verdicts`` has ``doc_id``, ``log_weight``, ``sample_key`` and ``kept`` for each input row.
    ``accepts`` is the same decision as a predicate on ``doc_id`` and ``text``, so the documents
    themselves can be filtered without a shuffle.
    """

    verdicts: DataFrame
    accepts: Column


def resample_by_labels(
    docs: DataFrame, labels: DataFrame, **options
) -> ResamplingResult:
    """Resample towards the documents labelled ``quality`` 1, keeping the estimated high-quality fraction.

    The sampling fraction is the positive label rate plus two standard errors, since dropping clean text
    is the costlier error. Labels with a null quality or no matching document are ignored, so an already
    cleaned corpus loses no further rows. Without a positive label there is no target, and nothing is
    rejected. ``options`` are passed to ``resample``.
    """
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    n_labelled, n_positive = labels.agg(
        *aliased_exprs(judged="count(quality)", good="count_if(quality = 1)")
    ).first()
    share = n_positive / n_labelled if n_positive else 1.0
    margin = 2 * math.sqrt(share * (1 - share) / max(n_labelled, 1))
    return resample(
        docs, labels.filter("quality = 1"), min(share + margin, 1.0), **options
    )


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float,
    buckets: int = 1 << 16,
    max_target_docs: int = 200_000,
    seed: int = 0,
) -> ResamplingResult:
    """Sample ``share`` of the rows, rounded up, favouring those similar to the documents in ``target_ids``.

    The target model is fitted on a deterministic sample of at most ``max_target_docs`` ids, and the
    raw model on every document. If there is no target text, nothing is rejected. Otherwise, texts
    without words have null weights and are never sampled. The noise is a hash of id and text, so task
    retries are deterministic. Rows with null ids are treated as ordinary raw text. Duplicate rows get
    the same sample key and are kept or dropped together.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    texts = select_texts(docs)
    target_sample = _sample_ids(target_ids, max_target_docs, seed).withColumn(
        "is_target", lit(True)
    )
    raw_counts, target_counts = _count_ngrams(
        texts.join(broadcast(target_sample), "doc_id", "left"), buckets
    )
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        np.log((target_counts + _SMOOTHING) / (expected + _SMOOTHING))
    )

    @arrow_udf("double")
    def log_weight_udf(column: pa.Array) -> pa.Array:
        return _compute_log_weights(column, log_ratios.value)

    log_weight = log_weight_udf(expr("coalesce(text, '')"))
    hash_bits = (
        f"shiftrightunsigned(xxhash64({seed}, bigint(doc_id), coalesce(text, '')), 12)"
    )
    noise = expr(f"-ln(-ln(({hash_bits} + 0.5D) / {1 << 52}))")
    weighted = texts.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    keyed, metrics = stage_with_metrics(
        weighted.selectExpr("doc_id", "log_weight", "log_weight + noise AS sample_key"),
        "weights",
        rows="count(*)",
        weighed="count(sample_key)",
    )
    if not target_counts.any():
        return ResamplingResult(keyed.withColumn("kept", lit(True)), lit(True))

    sample_size = min(math.ceil(share * metrics["rows"]), metrics["weighed"])
    ranked = assign_sorted_row_numbers(
        keyed.select("sample_key").dropna(), [desc("sample_key")], "place"
    )
    cutoff = ranked.filter(col("place") == sample_size).first()["sample_key"]
    is_kept = coalesce(col("sample_key") >= cutoff, lit(False))
    return ResamplingResult(
        keyed.withColumn("kept", is_kept),
        coalesce(log_weight + noise >= cutoff, lit(False)),
    )


def _sample_ids(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` distinct ids with the smallest hashes, pre-filtering to about twice that many."""
    ids = df.selectExpr("bigint(doc_id) AS doc_id").distinct()
    uniform_hash = expr(f"shiftrightunsigned(xxhash64({seed}, doc_id), 12) / {1 << 52}")
    return (
        ids.filter(uniform_hash * ids.count() < 2 * size + 64)
        .orderBy(uniform_hash, "doc_id")
        .limit(size)
    )


def _count_ngrams(texts: DataFrame, buckets: int) -> np.ndarray:
    """Return the raw and target n-gram counts per bucket, collecting one row per bucket to the driver."""
    partial_counts = texts.selectExpr(
        "text", "is_target IS NOT NULL AS is_target"
    ).mapInArrow(
        partial(_count_partition, buckets), "bucket bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*aliased_exprs(raw="sum(raw)", target="sum(target)"))
        .toArrow()
    )
    counts = np.zeros((2, buckets))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["raw"].to_numpy(),
        totals["target"].to_numpy(),
    )
    return counts


def _count_partition(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in split_batches(batches):
        row, bucket = _hash_ngrams(batch["text"], buckets)
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        raw_counts += np.bincount(bucket, minlength=buckets)
        target_counts += np.bincount(bucket[is_target[row]], minlength=buckets)
    nonempty = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "raw": raw_counts[nonempty],
            "target": target_counts[nonempty],
        }
    )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    weights = [pa.array([], pa.float64())]
    for batch in split_batches([pa.record_batch({"text": texts})]):
        row, bucket = _hash_ngrams(batch["text"], len(log_ratios))
        ngram_counts = np.bincount(row, minlength=len(batch))
        log_ratio_sums = np.bincount(row, log_ratios[bucket], minlength=len(batch))
        weights.append(
            pa.array(
                _PASSAGE_GRAMS * log_ratio_sums / np.maximum(ngram_counts, 1),
                mask=ngram_counts == 0,
            )
        )
    return pa.concat_arrays(weights)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram."""
    words = WordBatch(texts)
    shapes = _compute_word_shapes(words)
    bigrams = np.flatnonzero(words.fits(2))
    hashes = np.concatenate(
        [
            words.hashes,
            *(
                mix64(items[bigrams] * GOLDEN_RATIO_64 + items[bigrams + 1])
                for items in (words.hashes, shapes)
            ),
        ]
    )
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.concatenate(
        [words.row, words.row[bigrams], words.row[bigrams]]
    ), bucket.view(np.int64)


def _compute_word_shapes(words: WordBatch) -> np.ndarray:
    """Encode each word's first and last byte class, and whether it starts a trigram seen earlier in its text."""
    byte_class = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        byte_class[first : last + 1] = first
    trigrams = np.flatnonzero(words.fits(3))
    trigram_keys = words.hash_runs(trigrams, 3) + words.row[trigrams].view(np.uint64)
    codes = pa.array(trigram_keys).dictionary_encode().indices.to_numpy()
    is_repeat = np.zeros(len(words.hashes), np.uint64)
    is_repeat[trigrams[1:]] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return (
        byte_class[words.data[words.starts]] * 512
        + byte_class[words.data[words.ends - 1]] * 2
        + is_repeat
    )
