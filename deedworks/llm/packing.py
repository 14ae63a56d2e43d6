"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece whose length lies in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of
class k holds exactly k pieces. This needs no search or coordination, so pieces are hash-partitioned into
lanes that are packed independently. On its own, it would leave about a seventh of all positions as padding,
so a document that underfills its slot is split to fill the next smaller slot exactly.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import to_binary_array, counts_to_offsets, split_batches
from deedworks.llm.documents import select_texts
from deedworks.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from deedworks.operators.groups import repartition_round_robin
from deedworks.operators.staging import stage_with_metrics

# Pieces in this size class or higher are too small to need slots; they are packed first-fit with the leftovers.
MIN_SIZE_CLASS = 32
PIECES_PER_LANE = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_LANE_SHIFT = 32


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 1 / 32,
) -> DataFrame:
    """Tokenize, append ``end_id``, and split into pieces that fill their slots to within ``max_padding``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, and
    its ``ids`` as little-endian 32-bit integers. A larger ``max_padding`` means fewer splits; at 1, only
    documents that exceed ``capacity`` are split. An empty text yields one piece containing ``end_id``.
    Rows with null or duplicate ids are packed in full like any other row.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return select_texts(docs).mapInArrow(
        partial(_chunk_partition, definition, end_id, capacity, max_padding),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pieces_per_lane: int = PIECES_PER_LANE
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``size_class`` to each piece, preserving all other columns.

    ``size_class`` is the number of pieces in the sequence, or 0 for sequences packed first-fit from a
    lane's small and leftover pieces. Ties in length are broken by ``doc_id`` and ``start``, so the
    result does not depend on partitioning or retries.
    """
    staged, metrics = stage_with_metrics(
        pieces.drop("sequence_id", "offset", "size_class"),
        "pieces",
        pieces="count(*)",
        longest="max(length)",
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {metrics['longest']} tokens exceeds the capacity of {capacity}"
        )
    num_lanes = max(math.ceil(metrics["pieces"] / pieces_per_lane), 1)
    unassigned = staged.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset", "0L AS size_class"
    )
    # Until a piece is packed, sequence_id holds its lane number.
    with_lanes = unassigned.withColumn(
        "sequence_id", expr(f"int(pmod(xxhash64(doc_id, start, length), {num_lanes}))")
    )

    def pack(lane: pa.Table) -> pa.Table:
        return _pack_lane(lane, capacity)

    return (
        repartition_round_robin(with_lanes, "sequence_id", num_lanes)
        .groupBy("sequence_id")
        .applyInArrow(pack, unassigned.schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_padding: float
) -> list[int]:
    """Return the lengths of the pieces that a document of ``num_tokens`` tokens is split into."""
    num_full, remainder = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full
    while remainder:
        size_class = capacity // remainder
        fits = size_class >= MIN_SIZE_CLASS or remainder * size_class >= capacity * (
            1 - max_padding
        )
        lengths.append(remainder if fits else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def _chunk_partition(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    max_padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, 4 << 20):
        encoder = encoder or Encoder(definition.value)
        ids, doc_offsets = encoder.encode(batch["text"])
        ids, token_counts = (
            np.insert(ids, doc_offsets[1:], end_id),
            np.diff(doc_offsets) + 1,
        )
        lengths_per_doc = [
            compute_piece_lengths(count, capacity, max_padding)
            for count in token_counts.tolist()
        ]
        row_idx = np.repeat(
            np.arange(len(batch)),
            [len(piece_lengths) for piece_lengths in lengths_per_doc],
        )
        lengths = np.concatenate(lengths_per_doc)
        piece_offsets = counts_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": piece_offsets[:-1] - counts_to_offsets(token_counts)[row_idx],
                "length": lengths,
                "ids": to_binary_array(
                    ids.view(np.uint8), piece_offsets * TOKEN_ID_DTYPE.itemsize
                ),
                "doc_tokens": token_counts[row_idx],
            }
        )


def _pack_lane(lane: pa.Table, capacity: int) -> pa.Table:
    lane = lane.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    lengths = lane["length"].to_numpy()
    piece_classes = capacity // lengths
    sequence, offset, size_class = np.zeros((3, len(lane)), np.int64)
    num_bins = 0
    for pieces_per_bin in range(1, MIN_SIZE_CLASS):
        members = np.flatnonzero(piece_classes == pieces_per_bin)
        bins = members[: len(members) // pieces_per_bin * pieces_per_bin].reshape(
            -1, pieces_per_bin
        )
        sequence[bins] = num_bins + np.arange(len(bins))[:, None]
        offset[bins] = lengths[bins].cumsum(axis=1) - lengths[bins]
        size_class[bins] = pieces_per_bin
        num_bins += len(bins)

    leftovers = np.flatnonzero(size_class == 0)
    # First-fit leaves at most one sequence half empty, which bounds the number of bins needed.
    bin_loads = np.zeros(2 * lengths[leftovers].sum() // capacity + 1, np.int64)
    for piece in leftovers:
        bin_idx = np.argmax(bin_loads <= capacity - lengths[piece])
        sequence[piece], offset[piece] = num_bins + bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += lengths[piece]
    base_sequence_id = lane["sequence_id"][0].as_py() << _LANE_SHIFT
    updated_columns = {
        "sequence_id": base_sequence_id + sequence,
        "offset": offset,
        "size_class": size_class,
    }
    return pa.table(
        {name: updated_columns.get(name, lane[name]) for name in lane.column_names}
    )
