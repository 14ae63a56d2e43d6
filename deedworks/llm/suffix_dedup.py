"""Exact substring deduplication: remove repeated byte strings of a given length using a suffix array.

Sorting one row per corpus byte would shuffle about a hundred times the corpus size, so the suffix array
is sparse. Texts are split into *phrases* at minimizers, which depend only on nearby bytes, so equal
strings are split identically. Each window of the requested length is *anchored* at its first minimizer.

1. Each suffix's initial rank is the hash of its first phrase.
2. Prefix doubling pairs each rank with the one 1, 2, 4, ... phrases ahead, sorts the pairs and re-ranks
   them. A suffix drops out when its rank is unique, or when doubling again would exceed the prefix that
   equal windows are guaranteed to share.
3. Equal windows are now anchored at suffixes of equal rank. Window ends don't align with phrase
   boundaries, so the windows anchored at suffixes that are still tied are compared byte by byte.

The result is the same as that of a full suffix array.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm import batches as arrays
from deedworks.llm.distinct_texts import DistinctTexts, collect_per_text
from deedworks.llm.documents import ROW_KEY, sql_let, select_texts
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.joins import null_safe_join, union_all
from deedworks.operators.staging import stage, stage_with_metrics

# Skewed ranks are salted so that each task handles the windows of about this many suffixes.
SKEW_THRESHOLD = 1024

_GRAM_BYTES = 8
_BYTES_PER_COMPARISON = 16 << 20

_SUFFIX_SCHEMA = (
    "rank bigint, text_no bigint, place int, doublings int, first int, windows int"
)
_WINDOW_SET_SCHEMA = "text_no bigint, first int, members bigint"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, spans {arrays.SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, crowded: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the
    ``kept_bytes``, which may end mid-character. All occurrences are removed, including overlapping ones
    and repeats within one document. Substrings are matched on the original input and never cross
    documents. Ids do not affect matching, so they may be null or duplicated. Duplicate rows match each
    other and lose all their bytes, unless they are shorter than ``length``.
    """
    if length < 2 * _GRAM_BYTES:
        raise ValueError(f"length must be at least {2 * _GRAM_BYTES} bytes")
    rows = select_texts(docs).selectExpr("*", f"{ROW_KEY} AS row_key")
    full_range = f"if(octet_length(text) < {length}, NULL, array(named_struct('start', 0, 'end', octet_length(text))))"
    with_ranges = rows.join(
        _find_repeated_ranges(docs, length, crowded), "row_key", "left"
    )
    with_ranges = with_ranges.selectExpr(
        "doc_id", "text", f"if(copies = 1, ranges, {full_range}) AS ranges"
    )
    return with_ranges.mapInArrow(_remove_ranges_in_partition, _RESULT_SCHEMA)


@with_scratch_cleanup
def _find_repeated_ranges(docs: DataFrame, length: int, crowded: int) -> DataFrame:
    """Return the number of ``copies`` and the sorted repeated byte ``ranges`` for the first copy of each text."""
    corpus = DistinctTexts(docs)
    tied = _find_tied_suffixes(
        corpus.texts().mapInArrow(
            partial(_compute_initial_ranks, length), _SUFFIX_SCHEMA
        )
    )
    unskewed, skewed = (
        _attach_segments(corpus, tied.filter(f"ties {op} {crowded}"), length)
        for op in ("<=", ">")
    )
    segments = unskewed.drop("ties").unionByName(
        _salt_skewed_ranks(skewed, length, crowded)
    )
    num_groups = max(
        math.ceil(
            (tied.selectExpr("sum(windows)").first()[0] or 0)
            * length
            / _BYTES_PER_COMPARISON
        ),
        1,
    )
    # A window set is the offset of a suffix's first anchored window plus a bitmask of start offsets from there.
    window_sets = [
        tied.selectExpr("text_no", "first", "shiftleft(1L, windows) - 1 AS members"),
        stage(_find_unique_windows_by_rank(segments, length, num_groups), "unique"),
    ]
    repeated = union_all(window_sets).repartition("text_no").groupBy("text_no", "first")
    repeated = repeated.agg(*aliased_exprs(members="bit_xor(members)")).filter(
        "members != 0"
    )
    covered_range = f"""named_struct(
        'start', first + bit_count((members & -members) - 1), 'end', first + length(bin(members)) + {length - 1})"""
    ranges = repeated.groupBy("text_no").agg(
        *aliased_exprs(ranges=f"sort_array(collect_list({covered_range}))")
    )
    return corpus.index.join(ranges, "text_no", "left").select(
        "row_key", "copies", "ranges"
    )


@with_scratch_cleanup
def _find_tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Run prefix doubling and return the suffixes that anchor windows and are tied on their final ``rank``."""
    finished = (
        tied.filter(f"doublings = {iteration}")
        for iteration, tied in enumerate(_run_prefix_doubling(suffixes))
    )
    return (
        union_all(finished)
        .filter("windows > 0")
        .select("text_no", "first", "windows", "rank", "ties")
    )


def _run_prefix_doubling(suffixes: DataFrame) -> Iterator[DataFrame]:
    """Yield the suffixes still tied on their first 1, 2, 4, ... phrases, until none can be doubled further."""
    tied_ranks = (
        suffixes.groupBy("rank").agg(*aliased_exprs(ties="count(*)")).filter("ties > 1")
    )
    active = stage(suffixes.join(stage(tied_ranks, "ranks"), "rank"), "suffixes")
    text_window = "OVER (PARTITION BY text_no ORDER BY place)"
    for iteration in count():
        yield active
        # If a suffix within the offset was dropped as unique, the doubled prefix is unique as well.
        offset = 1 << iteration
        partner_rank = f"if(lead(place, {offset}) {text_window} = place + {offset}, lead(rank, {offset}) {text_window}, NULL)"
        paired = active.selectExpr("* EXCEPT (ties)", f"{partner_rank} AS partner")
        pairs, metrics = stage_with_metrics(
            paired.filter(f"doublings > {iteration} AND partner IS NOT NULL"),
            "pairs",
            pairs="count(*)",
        )
        if not metrics["pairs"]:
            return
        active = stage(_rerank_suffixes(pairs), "suffixes")


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Re-rank tied suffixes by (``rank``, ``partner``). Pairs are deduplicated first, so each is sorted once."""
    tied_pairs = (
        pairs.groupBy("rank", "partner")
        .agg(*aliased_exprs(ties="count(*)"))
        .filter("ties > 1")
    )
    ranks = tied_pairs.orderBy("rank", "partner").selectExpr(
        "*", "monotonically_increasing_id() AS doubled"
    )
    ranked = null_safe_join(pairs, stage(ranks, "ranks"), ["rank", "partner"], "inner")
    return ranked.drop("rank", "partner").withColumnRenamed("doubled", "rank")


def _attach_segments(
    corpus: DistinctTexts, suffixes: DataFrame, length: int
) -> DataFrame:
    """Attach to each suffix the text ``segment`` covered by the windows it anchors.

    ``members`` is a bitmask of the windows to compare, starting after the ``skipped`` ones, and ``copies``
    is the number of segments the row represents.
    """
    texts = corpus.texts(
        collect_per_text(suffixes, suffixes="struct(rank, ties, first, windows)")
    )
    segments_expr = f"""transform(suffixes, suffix -> struct(
        suffix.rank, suffix.ties, suffix.first, substring(bytes, suffix.first + 1, suffix.windows + {length - 1})))"""
    segments = texts.selectExpr(
        "text_no",
        f"inline({sql_let(segments_expr, bytes='binary(text)')}) AS (rank, ties, first, segment)",
    )
    window_mask = f"shiftleft(1L, length(segment) - {length - 1}) - 1"
    return segments.select(
        "*", *aliased_exprs(members=window_mask, skipped="0", copies="1L")
    )


def _salt_skewed_ranks(segments: DataFrame, length: int, crowded: int) -> DataFrame:
    """Salt skewed ranks with a hash of each window, so that equal windows stay in the same group.

    A segment is replicated to every salt bucket in which it has windows, and trimmed to those windows.
    Segments are deduplicated before and after salting, so a very frequent window produces few rows.
    """
    dedup_aggs = aliased_exprs(
        text_no="min(text_no)", first="min(first)", copies="sum(copies)"
    )
    dedup_keys = ["rank", "ties", "segment"]
    distinct = segments.groupBy(*dedup_keys).agg(*dedup_aggs)
    windows = distinct.selectExpr(
        "*", f"explode(sequence(0, length(segment) - {length})) AS shift"
    )
    salt = f"pmod(xxhash64(substring(segment, shift + 1, {length})), ceil(ties / {crowded}))"
    salted = windows.groupBy(*distinct.columns, *aliased_exprs(salt=salt)).agg(
        *aliased_exprs(
            members="bit_or(shiftleft(1L, shift))",
            skipped="min(shift)",
            last="max(shift)",
        )
    )
    trimmed_keys = aliased_exprs(
        rank="xxhash64(rank, salt)",
        segment=f"substring(segment, skipped + 1, last - skipped + {length})",
        members="shiftright(members, skipped)",
    )
    return salted.groupBy(*trimmed_keys).agg(
        *dedup_aggs, *aliased_exprs(skipped="min(skipped)")
    )


def _find_unique_windows_by_rank(
    segments: DataFrame, length: int, num_groups: int
) -> DataFrame:
    """Return the windows that occur once, bucketing by rank so that one task sees all segments of a rank."""

    def find_unique_in_group(group: pa.Table) -> pa.Table:
        return _find_unique_windows(group, length)

    bucketed = segments.selectExpr(
        f"pmod(xxhash64(rank), {num_groups}) AS ranks", "* EXCEPT (rank)"
    )
    return bucketed.groupBy("ranks").applyInArrow(
        find_unique_in_group, _WINDOW_SET_SCHEMA
    )


def _find_unique_windows(group: pa.Table, length: int) -> pa.Table:
    segments = group["segment"].combine_chunks().dictionary_encode()
    _, first_rows = np.unique(segments.indices.to_numpy(), return_index=True)
    copies = np.bincount(segments.indices.to_numpy(), group["copies"].to_numpy())
    candidate_masks, skipped = (
        group[name].to_numpy()[first_rows] for name in ("members", "skipped")
    )
    data, bounds = arrays.flatten_bytes(segments.dictionary)
    segment_idx, shift = arrays.expand_counts(np.diff(bounds) - length + 1)
    is_candidate = (candidate_masks[segment_idx] >> shift) & 1 == 1
    segment_idx = segment_idx[is_candidate]
    shift = shift[is_candidate]
    windows = sliding_window_view(data, length)[bounds[segment_idx] + shift]
    codes = arrays.to_binary_array(
        windows.ravel(), np.arange(len(windows) + 1) * length
    ).dictionary_encode()
    codes = codes.indices.to_numpy()
    is_unique = np.bincount(codes, copies[segment_idx])[codes] == 1
    unique_masks = (
        np.add.reduceat(is_unique.astype(np.int64) << shift, np.flatnonzero(shift == 0))
        << skipped
    )
    suffix_keys = group.select(["text_no", "first"]).take(first_rows[unique_masks != 0])
    return suffix_keys.append_column(
        "members", pa.array(unique_masks[unique_masks != 0])
    )


def _compute_initial_ranks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per phrase with its suffix's initial rank, maximum doublings, and anchored windows."""
    window_size = min(length // 4, 62)
    # Starting at their anchor, any two equal windows are split identically for at least this many bytes.
    shared_bytes = length - 2 * window_size - _GRAM_BYTES + 2
    for batch in arrays.split_batches(batches, 1 << 18):
        data, bounds = arrays.flatten_bytes(batch["text"])
        first_starts, window_counts, anchors, row = _find_minimizers(
            data, bounds, window_size
        )
        anchor_idx = np.arange(len(anchors))
        row_bounds = np.searchsorted(row, np.arange(len(bounds)))
        phrase_counts = (
            np.minimum(
                np.searchsorted(anchors, anchors + shared_bytes),
                row_bounds[row + 1] - 1,
            )
            - anchor_idx
        )
        valid_idx = np.flatnonzero(
            (phrase_counts > 0) & (np.diff(bounds)[row] >= length)
        )
        row = row[valid_idx]
        int_columns = {
            "place": valid_idx - row_bounds[row],
            "doublings": np.frexp(phrase_counts[valid_idx])[1] - 1,
            "first": first_starts[valid_idx] - bounds[row],
            "windows": np.clip(
                bounds[row + 1] - length + 1 - first_starts[valid_idx],
                0,
                window_counts[valid_idx],
            ),
        }
        ranks = arrays.hash_ranges(
            data, anchors[valid_idx], anchors[valid_idx + 1] + _GRAM_BYTES
        ).view(np.int64)
        columns = {"rank": ranks, "text_no": batch["text_no"].take(row)}
        yield pa.record_batch(
            columns
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )


def _find_minimizers(
    data: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """For each start offset, select the leftmost minimum-hash n-gram among the next ``window_size`` in its text.

    For each minimizer, returns the first start that selects it, the number of starts that do, its position,
    and its row index.
    """
    min_keys = arrays.read_uint64_windows(data) * arrays.GOLDEN_RATIO_64
    min_keys &= np.uint64(0xFFFFFFFF << 32)
    min_keys |= np.arange(len(data), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    is_run_start = np.ones(len(min_keys), bool)
    is_run_start[1:] = min_keys[1:] != min_keys[:-1]
    is_run_start[bounds[bounds < len(min_keys)]] = True
    run_starts = np.flatnonzero(is_run_start)
    row = np.searchsorted(bounds, run_starts, "right") - 1
    in_bounds = run_starts + window_size + _GRAM_BYTES - 1 <= bounds[row + 1]
    minimizers = (
        run_starts,
        np.diff(run_starts, append=len(min_keys)),
        min_keys[run_starts].view(np.int64) & 0xFFFFFFFF,
        row,
    )
    return tuple(values[in_bounds] for values in minimizers)


def _remove_ranges_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        row, ranges = arrays.flatten_lists(batch["ranges"])
        starts, ends = (
            bounds[row] + ranges.field(name).to_numpy() for name in ("start", "end")
        )
        spans, kept_bytes = arrays.remove_ranges(
            data, bounds, *arrays.merge_ranges(row, starts, ends)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": spans,
                "kept_bytes": kept_bytes,
            }
        )
