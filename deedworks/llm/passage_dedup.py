"""Remove passages that appear in an earlier document, using difference-cover anchors to find them.

A difference cover D modulo v contains a pair of members for every difference. So wherever a passage starts
in two texts, both reach a position in D after the same offset of fewer than v words. Hashing *anchors* of
(window - v + 1) words at those positions, a fifth of the total, is therefore enough to find every shared
window. Repeated anchors are extended to the windows that contain them, and only those are compared.

Neither step joins on a hash. Each aggregates to find the exceptions (unique anchors, and the first document
containing each window), so a passage in a third of all documents is collapsed by map-side aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import (
    SPANS_TYPE,
    WordBatch,
    remove_ranges,
    flatten_lists,
    merge_ranges,
    split_batches,
)
from deedworks.llm.distinct_texts import DistinctTexts, collect_per_text
from deedworks.llm.documents import ROW_KEY, select_texts
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.staging import stage

# Perfect difference sets, keyed by period: every nonzero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` in UTF-8 bytes,
    and the ``kept_text`` with its original whitespace. Windows are matched against the unmodified input by
    128-bit hash. Repeats within a document are kept, as are texts shorter than a window. Null ids sort last,
    different texts with the same id are ordered by their SHA-256, and duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    rows = select_texts(docs).selectExpr("*", f"{ROW_KEY} AS row_key")
    annotated = rows.join(
        _find_unique_anchors_and_first_windows(docs, window), "row_key", "left"
    ).drop("row_key", "text_no")
    return annotated.mapInArrow(
        partial(_remove_passages_in_partition, window), _RESULT_SCHEMA
    )


@with_scratch_cleanup
def _find_unique_anchors_and_first_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return start positions of unique anchors (``lonely``) and first-seen windows (``original``) for each text's first copy."""
    corpus = DistinctTexts(docs)
    anchors = corpus.texts().mapInArrow(
        partial(_hash_anchors, window), "hash bigint, text_no bigint, place bigint"
    )
    anchor_counts = anchors.groupBy("hash").agg(
        *aliased_exprs(found="count(*)", text_no="min(text_no)", place="min(place)")
    )
    unique_anchors = stage(
        collect_per_text(anchor_counts.filter("found = 1"), lonely="int(place)"),
        "lonely",
    )

    windows = corpus.texts(unique_anchors, "left").mapInArrow(
        partial(_hash_windows, window),
        "high bigint, low bigint, text_no bigint, place bigint",
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        *aliased_exprs(place="min_by(place, text_no)", text_no="min(text_no)")
    )
    first_windows = collect_per_text(first_occurrences, original="int(place)")
    texts = corpus.index.select("text_no", "row_key")
    return texts.join(unique_anchors, "text_no", "left").join(
        first_windows, "text_no", "left"
    )


def _choose_period(window: int) -> int:
    """Return the longest period whose anchors span at least a third of the window, which keeps them selective."""
    return max(
        period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) >= window
    )


def _select_anchors(words: WordBatch, window: int) -> np.ndarray:
    period = _choose_period(window)
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    return in_cover[words.place % period] & words.fits(window - period + 1)


def _to_word_indices(words: WordBatch, position_lists: pa.Array) -> np.ndarray:
    row_idx, positions = flatten_lists(position_lists)
    return words.bounds[row_idx] + positions.to_numpy()


def _find_candidate_windows(
    words: WordBatch, unique_anchors: pa.Array, window: int
) -> np.ndarray:
    """Return a mask of the words that start a window containing a repeated anchor."""
    is_repeated = _select_anchors(words, window)
    is_repeated[_to_word_indices(words, unique_anchors)] = False
    period = _choose_period(window)
    prefix_sums = np.cumsum(
        np.concatenate([[False], is_repeated, np.zeros(period - 1, bool)])
    )
    return (prefix_sums[period:] > prefix_sums[:-period]) & words.fits(window)


def _build_position_batch(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, **hashes: np.ndarray
) -> pa.RecordBatch:
    columns = {name: values.view(np.int64) for name, values in hashes.items()}
    return pa.record_batch(
        columns
        | {
            "text_no": batch["text_no"].take(words.row[starts]),
            "place": words.place[starts],
        }
    )


def _hash_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        starts = np.flatnonzero(_select_anchors(words, window))
        yield _build_position_batch(
            batch,
            words,
            starts,
            hash=words.hash_runs(starts, window - _choose_period(window) + 1),
        )


def _hash_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        starts = np.flatnonzero(_find_candidate_windows(words, batch["lonely"], window))
        high, low = (words.hash_runs(starts, window, seed) for seed in (0, 1))
        yield _build_position_batch(batch, words, starts, high=high, low=low)


def _remove_passages_in_partition(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        # A later copy of a text has no unique anchors or first-seen windows, so all of its windows are removed.
        starts = np.flatnonzero(_find_candidate_windows(words, batch["lonely"], window))
        all_starts = np.concatenate(
            [starts, _to_word_indices(words, batch["original"])]
        )
        row_scoped_hashes = words.hash_runs(all_starts, window) + words.row[
            all_starts
        ].view(np.uint64)
        starts = starts[
            ~np.isin(row_scoped_hashes[: len(starts)], row_scoped_hashes[len(starts) :])
        ]
        row_idx, span_starts, span_ends = merge_ranges(
            words.row[starts], starts, starts + window
        )
        spans, kept_bytes = remove_ranges(
            words.data,
            words.byte_bounds,
            row_idx,
            words.starts[span_starts],
            words.ends[span_ends - 1],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    row_idx, span_ends - span_starts, len(batch)
                ).astype(np.int64),
                "spans": spans,
                "kept_text": kept_bytes.view(pa.string()),
            }
        )
