"""Array helpers for tasks that process Arrow batches of texts.

The texts of a batch are concatenated into one byte array. As in Arrow, n + 1 *offsets* (also called
*bounds*) delimit the n groups of such a flat array.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROW_BYTES = 256


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = 1 << 20,
    size: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` to limit a task's array sizes.

    Row sizes are read from the column named by ``size``, and default to the byte length of ``text``.
    """
    for batch in batches:
        row_sizes = batch[size] if size else pc.binary_length(batch["text"])
        cumulative_bytes = np.cumsum(row_sizes.to_numpy() + _ROW_BYTES, dtype=np.int64)
        split_points = np.flatnonzero(
            np.diff(cumulative_bytes // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert n group sizes to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements, treating null lists as empty."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    range_indices, chunk_indices = expand_counts(chunk_counts)
    chunk_starts = starts[range_indices] + 8 * chunk_indices
    remaining = ends[range_indices] - chunk_starts
    values = read_uint64_windows(data)[chunk_starts] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(values) + remaining.view(np.uint64)),
        counts_to_offsets(chunk_counts)[:-1],
    )


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.row, self.place = expand_counts(self.counts)
        self.hashes = hash_ranges(self.data, self.starts, self.ends)

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that can start an n-gram of ``length`` words within their text."""
        return self.place + length <= self.counts[self.row]

    def hash_runs(
        self, starts: np.ndarray, length: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of the n-gram of ``length`` words at each word index in ``starts``.

        Different seeds give independent hashes.
        """
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        size = len(self.hashes) + 1
        prefix_sums = np.zeros(size, np.uint64)
        powers = np.cumprod(np.full(size - 1, base, np.uint64))
        np.cumsum(mix64(self.hashes + np.uint64(base)) * powers, out=prefix_sums[1:])
        inverse_powers = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )


def merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges within each row. Both starts and ends must be sorted ascending."""
    is_boundary = np.ones(len(row_indices) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    return (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def remove_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Remove sorted, disjoint byte ranges; return each text's removed spans (``SPANS_TYPE``) and remaining bytes."""
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining = to_binary_array(
        data[keep_mask], offsets - counts_to_offsets(ends - starts)[span_offsets]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans), remaining


class TextFragments:
    """Texts split into dictionary-encoded fragments, so that only the ``distinct`` ones need processing."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split_before: np.ndarray):
        is_boundary = np.append(split_before, True)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, fragment_offsets).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(fragment_offsets, offsets)

    def substitute(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rebuild the texts from one binary replacement per distinct fragment; return their bytes and offsets."""
        data, offsets = flatten_bytes(replacements.take(self.codes))
        return data, offsets[self.bounds]
