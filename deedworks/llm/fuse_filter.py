"""A static membership filter using about 9 bits per key, with no false negatives and a 0.4% false positive rate.

See Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022. Each key maps to one
slot in each of three consecutive segments, and the bytes in those slots XOR to the key's fingerprint.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from deedworks.llm.batches import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A three-way binary fuse filter over unsigned 64-bit keys."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``. Duplicates are allowed, and the result does not depend on key order."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and space overhead follow the paper's formulas for three-way filters.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        overhead = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(size * overhead / segment_length), 3)
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely absent and True for keys that may be present."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_hash = mix64(keys + np.uint64(self.seed))
        slot_hash = mix64(segment_hash).view(np.int64)
        first_segment = (
            segment_hash % np.uint64(len(self.cells) // self.segment_length - 2)
        ).view(np.int64)
        hash_index = np.arange(3)[:, None]
        slots = (first_segment + hash_index) * self.segment_length + (
            (slot_hash >> 18 * hash_index) & (self.segment_length - 1)
        )
        return slots, (slot_hash >> 56).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling fails."""
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        peel_stack = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_stack.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False
        for peeled, assigned_slots in reversed(peel_stack):
            self.cells[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[slots[:, peeled]]
            )
        return True
