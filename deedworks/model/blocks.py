"""Reconstruct sales from consecutive lines, since the open data has no deed ID.

A block is a run of consecutive lines within one file and department, grouped by date, nature,
clause and price. Its fingerprint identifies duplicates when the same block is redelivered.

The data can be heavily skewed towards one file and department, so no window is partitioned on
those keys alone over all lines. Instead, lines are chunked by line number and each chunk is split
into segments. Only each chunk's first and last segments are then compared, to merge blocks that
span a chunk boundary.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.fields import ADDRESS_FIELDS, LAND_FIELDS, PARCEL_FIELDS, UNIT_FIELDS
from deedworks.functions.codes import filter_with_department, with_parcel_codes
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import ADDRESS_KEY, LAND_KEY, PRICE, UNIT_KEY
from deedworks.operators.groups import over_cumulative_rows, over_clause
from deedworks.operators.staging import COMPACT_CODEC, stage, stage_with_metrics

CHUNK_LINES = 1 << 14

# All input columns needed to compute blocks and their fingerprints.
_TERM_FIELDS = ("date_mutation", "nature_mutation", "no_disposition", "valeur_fonciere")
BLOCK_FIELDS = (
    "file_name",
    "no_ligne",
    *_TERM_FIELDS,
    *PARCEL_FIELDS,
    *ADDRESS_FIELDS,
    *UNIT_FIELDS,
    *LAND_FIELDS,
)

_FILE_DEPARTMENT_KEYS = ("file_name", "coddep")
_BLOCK_KEYS = ["block_start", "file_name"]
_SEGMENT_COLUMNS = (
    *_FILE_DEPARTMENT_KEYS,
    "piece_start",
    "gapless_to",
    "block_start",
    "datemut",
    "n_lines",
    "idopendata",
)

# The hash is the first key only because Spark sorts numbers much faster than similar file names.
_CHUNK_KEYS = ("chunk_hash", *_FILE_DEPARTMENT_KEYS, "chunk")

_TERMS_STRUCT = """struct(
    date_mutation AS day, nature_mutation AS nature, no_disposition AS clause,
    coalesce(price, 0) AS price)"""

# Shuffle hashes as binary, which is half the size of the hex string.
_LINE_HASH = f"""unhex(md5(concat(
    idpar, string(date_mutation), if(price IS NULL, '0', replace(valeur_fonciere, ',', '.')),
    string(coalesce(no_disposition, 0)), {ADDRESS_KEY}, {UNIT_KEY}, {LAND_KEY})))"""


@dataclass(frozen=True)
class Blocks:
    """Blocks reconstructed from staged lines.

    ``pieces`` has one row per segment (the part of a block within one chunk), with its first line number
    (``piece_start``) and the whole block's ``block_start``, ``datemut``, ``n_lines`` and fingerprint
    ``idopendata``. If a segment's line numbers are contiguous, ``gapless_to`` holds the last one.
    ``longest`` is the line count of the largest block.
    """

    pieces: DataFrame
    longest: int
    chunk_lines: int

    def table(self) -> DataFrame:
        """Return one row per block."""
        return self.pieces.filter("piece_start = block_start").drop(
            "piece_start", "gapless_to"
        )

    def label(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Add the given segment ``columns`` to the blocks' ``lines``, which must include ``coddep``.

        A marker row for each segment is sorted just before its first line and forward-filled.
        Unlike a join, this needs no join key per line and keeps the lines of a sale adjacent,
        so downstream partial aggregation can combine them before the shuffle.
        """
        marker_expr = f"struct({', '.join(columns)}) AS _marker"
        markers = self.pieces.selectExpr(
            *_FILE_DEPARTMENT_KEYS, "piece_start AS no_ligne", marker_expr
        )
        with_markers = _assign_chunks(
            lines.unionByName(markers, allowMissingColumns=True), self.chunk_lines
        )
        forward_fill_expr = f"last(_marker, true) {over_cumulative_rows(_CHUNK_KEYS, 'no_ligne, _marker IS NULL')} AS _label"
        labelled = with_markers.selectExpr("*", forward_fill_expr).filter(
            "_marker IS NULL"
        )
        return labelled.selectExpr(
            "* EXCEPT (chunk, chunk_hash, _marker, _label)", "_label.*"
        )


def rebuild_blocks(
    lines: DataFrame,
    fingerprints: bool = True,
    chunk_lines: int = CHUNK_LINES,
    watched: Sequence[str] = (),
) -> Blocks:
    """Group staged lines into blocks. If ``fingerprints`` is false, ``idopendata`` is null.

    If ``watched`` columns are given, ``changes`` lists their values on each segment's first line and at every change.
    """
    columns = (*_SEGMENT_COLUMNS, "changes") if watched else _SEGMENT_COLUMNS
    segments, metrics = stage_with_metrics(
        _split_into_segments(
            _assign_chunks(filter_with_department(lines), chunk_lines),
            fingerprints,
            watched,
        ),
        "pieces",
        COMPACT_CODEC,
        one_chunk="min(chunk) <=> max(chunk)",
        longest="coalesce(max(n_lines), 0)",
    )
    if metrics["one_chunk"]:
        return Blocks(segments.selectExpr(*columns), metrics["longest"], chunk_lines)

    boundary_segments = segments.filter("on_border")
    merged, merge_metrics = stage_with_metrics(
        _merge_boundary_segments(boundary_segments), "stitched", longest="max(n_lines)"
    )
    if fingerprints:
        merged = _fingerprint_split_blocks(
            merged, boundary_segments, merge_metrics["longest"], chunk_lines
        )
    interior_segments = segments.filter("NOT on_border")
    segments = interior_segments.selectExpr(*columns).union(merged.selectExpr(*columns))
    return Blocks(
        segments, max(metrics["longest"], merge_metrics["longest"]), chunk_lines
    )


def _assign_chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    chunk_expr = f"no_ligne div {chunk_lines}"
    return lines.selectExpr(
        "*",
        f"{chunk_expr} AS chunk",
        f"xxhash64(file_name, coddep, {chunk_expr}) AS chunk_hash",
    )


def _run_start_expr(
    prev_terms: str, curr_terms: str, order_col: str, partition_keys: tuple[str, ...]
) -> str:
    """Build SQL for the current run's start: the latest ``order_col`` where the sale terms begin a new run."""
    is_same_run = f"""{prev_terms}.day = {curr_terms}.day AND {prev_terms}.nature = {curr_terms}.nature AND (
        {prev_terms}.clause < {curr_terms}.clause
        OR ({prev_terms}.clause = {curr_terms}.clause AND {prev_terms}.price = {curr_terms}.price))"""
    return f"max(if({is_same_run}, NULL, {order_col})) {over_cumulative_rows(partition_keys, order_col)}"


def _split_into_segments(
    chunked_lines: DataFrame, fingerprints: bool, watched: Sequence[str]
) -> DataFrame:
    """Split each chunk into segments; boundary segments retain the values needed to merge across chunks."""
    priced = with_parcel_codes(chunked_lines).selectExpr("*", f"{PRICE} AS price")
    chunk_window = over_clause(_CHUNK_KEYS, "no_ligne")
    window_exprs = {
        "before": "lag(terms)",
        "last_line": "lag(no_ligne)",
        "next_line": "lead(no_ligne)",
    }
    change_aggs = {}
    if watched:
        fields = ", ".join(watched)
        window_exprs["last_values"] = f"lag(struct({fields}))"
        is_new = f"no_ligne = piece_start OR struct({fields}) != last_values"
        change_aggs["changes"] = (
            f"collect_list(if({is_new}, struct(no_ligne, {fields}), NULL))"
        )
    segmented_lines = (
        priced.selectExpr(
            *_CHUNK_KEYS,
            "no_ligne",
            *watched,
            f"{_TERMS_STRUCT} AS terms",
            f"{_LINE_HASH} AS line_hash",
        )
        .selectExpr(
            "*",
            *(f"{sql} {chunk_window} AS {name}" for name, sql in window_exprs.items()),
        )
        .selectExpr(
            "*",
            f"{_run_start_expr('before', 'terms', 'no_ligne', _CHUNK_KEYS)} AS piece_start",
        )
    )
    hashes_expr = "lower(listagg(hex(line_hash), ',') WITHIN GROUP (ORDER BY no_ligne))"
    segments = segmented_lines.groupBy(*_CHUNK_KEYS, "piece_start").agg(
        *aliased_exprs(
            datemut="min(terms.day)",
            n_lines="count(*)",
            gapless_to="if(bool_and(no_ligne = piece_start OR no_ligne - 1 <= last_line), max(no_ligne), NULL)",
            hashes=hashes_expr if fingerprints else "string(NULL)",
            chunk_head="max(if(before IS NULL, terms, NULL))",
            chunk_tail="max(if(next_line IS NULL, terms, NULL))",
            **change_aggs,
        )
    )
    is_boundary = "chunk_head IS NOT NULL OR chunk_tail IS NOT NULL"
    return segments.selectExpr(
        "* EXCEPT (chunk_hash, hashes)",
        "piece_start AS block_start",
        "md5(hashes) AS idopendata",
        f"{is_boundary} AS on_border",
        f"if({is_boundary}, hashes, NULL) AS hashes",
    )


def _merge_boundary_segments(boundary_segments: DataFrame) -> DataFrame:
    """Annotate boundary segments with their block's start, line count and whether it spans chunks (``divided``)."""
    with_previous = boundary_segments.selectExpr(
        "* EXCEPT (block_start)",
        f"lag(chunk_tail) {over_clause(_FILE_DEPARTMENT_KEYS, 'piece_start')} AS before",
    )
    block_start_expr = _run_start_expr(
        "before", "chunk_head", "piece_start", _FILE_DEPARTMENT_KEYS
    )
    block_window = over_clause([*_FILE_DEPARTMENT_KEYS, "block_start"])
    return with_previous.selectExpr(
        "*", f"{block_start_expr} AS block_start"
    ).selectExpr(
        "* EXCEPT (chunk, chunk_head, chunk_tail, on_border, hashes, before, n_lines)",
        f"sum(n_lines) {block_window} AS n_lines",
        f"count(*) {block_window} > 1 AS divided",
    )


def _fingerprint_split_blocks(
    merged: DataFrame,
    boundary_segments: DataFrame,
    max_block_lines: int,
    stream_threshold: int,
) -> DataFrame:
    """Fingerprint blocks that span chunks, streaming those over ``stream_threshold`` lines to bound memory."""
    hashes = boundary_segments.select("file_name", "piece_start", "hashes")
    split_segments = merged.filter("divided").join(hashes, ["piece_start", "file_name"])
    fingerprint_expr = "md5(listagg(hashes, ',') WITHIN GROUP (ORDER BY piece_start))"
    fingerprints = (
        split_segments.filter(f"n_lines <= {stream_threshold}")
        .groupBy(*_BLOCK_KEYS)
        .agg(*aliased_exprs(whole=fingerprint_expr))
    )
    if max_block_lines > stream_threshold:
        large_blocks = split_segments.filter(f"n_lines > {stream_threshold}").select(
            *_BLOCK_KEYS, "piece_start", "hashes"
        )
        sorted_segments = large_blocks.repartition(*_BLOCK_KEYS).sortWithinPartitions(
            *_BLOCK_KEYS, "piece_start"
        )
        fingerprints = fingerprints.union(
            sorted_segments.mapInArrow(_stream_digests, fingerprints.schema)
        )
    fingerprinted = merged.join(fingerprints, _BLOCK_KEYS, "left").selectExpr(
        "* EXCEPT (idopendata, whole)", "coalesce(whole, idopendata) AS idopendata"
    )
    return stage(fingerprinted, "fingerprinted")


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute block fingerprints from their sorted segments.

    Partial MD5 digests can't be merged, so a block's line hashes are streamed into the digest one
    segment at a time. Memory usage is therefore independent of block size.
    """
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for (block_start, file_name), block_segments in groupby(
        segments, itemgetter(*_BLOCK_KEYS)
    ):
        digest = hashlib.md5(
            next(block_segments)["hashes"].encode(), usedforsecurity=False
        )
        for segment in block_segments:
            digest.update(f",{segment['hashes']}".encode())
        yield pa.record_batch(
            [[block_start], [file_name], [digest.hexdigest()]], [*_BLOCK_KEYS, "whole"]
        )
