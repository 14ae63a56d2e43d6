"""Compact, broadcastable sets for filtering large tables without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.joins import null_safe_join
from deedworks.operators.sizes import is_small
from deedworks.operators.staging import stage, stage_with_metrics

# Bit width of a hash slot. A bitset of slots is always broadcast, since it has at most 2^19 words.
SLOT_BITS = 25

_MAX_BROADCAST_WORDS = 1 << 20

# A page is one row of 64 words, so this limit is 64 MB and covers over 500 million positions.
_MAX_BROADCAST_PAGES = 1 << 17


def word_index_expr(bit_index: str) -> str:
    """Return SQL for the index of the 64-bit word containing ``bit_index``."""
    return f"shiftright({bit_index}, 6)"


def bit_mask_expr(bit_index: str) -> str:
    """Return SQL for the mask that selects ``bit_index`` within its word."""
    return f"shiftleft(1L, int({bit_index} & 63))"


def hash_slot_expr(key: str) -> str:
    """Return SQL that hashes ``key``, even if null, to a ``SLOT_BITS``-bit slot. Distinct keys occasionally collide."""
    return f"(xxhash64({key}) & {(1 << SLOT_BITS) - 1})"


class BitSet:
    """Sparse bitset of the integer values of ``value_expr`` in ``rows``, storing only non-zero words."""

    def __init__(self, rows: DataFrame, value_expr: str):
        words = rows.groupBy(*aliased_exprs(_block=word_index_expr(value_expr))).agg(
            *aliased_exprs(_word=f"bit_or({bit_mask_expr(value_expr)})")
        )
        words, metrics = stage_with_metrics(words, "bits", words="count(*)")
        self._is_empty = not metrics["words"]
        self._words = (
            broadcast(words) if metrics["words"] <= _MAX_BROADCAST_WORDS else words
        )
        self._holds = expr(
            f"{word_index_expr(value_expr)} = _block AND (_word & {bit_mask_expr(value_expr)}) != 0"
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose value is in the set, skipping the scan if the set is empty."""
        return (
            rows.filter("false")
            if self._is_empty
            else rows.join(self._words, self._holds, "semi")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose value is not in the set."""
        return rows.join(self._words, self._holds, "anti")


class PositionSet:
    """Paged bitmap of integer positions per group, such as line numbers per file, using one bit per position."""

    def __init__(self, rows: DataFrame, group_key: str, position: str):
        grouped = rows.groupBy(
            *aliased_exprs(_group=group_key, _block=word_index_expr(position))
        )
        words = grouped.agg(*aliased_exprs(_word=f"bit_or({bit_mask_expr(position)})"))
        pages = words.groupBy("_group", *aliased_exprs(_page=word_index_expr("_block")))
        pages = pages.agg(
            *aliased_exprs(
                _words="map_from_entries(collect_list((_block & 63, _word)))"
            )
        )
        dense_words = expr(
            "transform(sequence(0L, 63L), n -> coalesce(try_element_at(_words, n), 0L))"
        )
        pages, metrics = stage_with_metrics(
            pages.withColumn("_words", dense_words), "positions", pages="count(*)"
        )
        self._group = group_key
        self._pages = (
            broadcast(pages) if metrics["pages"] <= _MAX_BROADCAST_PAGES else pages
        )

    def flag_others(self, rows: DataFrame, position: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, true when a row's ``position`` is not in the set for its group."""
        word_index = word_index_expr(position)
        joined = rows.join(
            self._pages,
            expr(f"{self._group} = _group AND {word_index_expr(word_index)} = _page"),
            "left",
        )
        word = f"coalesce(get(_words, int({word_index} & 63)), 0L)"
        return joined.selectExpr(
            "* EXCEPT (_group, _page, _words)",
            f"({word} & {bit_mask_expr(position)}) = 0 AS {output_col}",
        )


class KeySet:
    """Distinct values of the ``key`` column in ``rows``, staged as ``keys`` for filtering multiple tables."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.keys = stage(rows.select(key).distinct(), "keys")
        self._slots = (
            None if is_small(self.keys) else BitSet(self.keys, hash_slot_expr(key))
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the set (null-safe). Rows with no matching hash slot are never shuffled."""
        if self._slots is None:
            return null_safe_join(rows, broadcast(self.keys), [self.key], "semi")
        return null_safe_join(self._slots.members(rows), self.keys, [self.key], "semi")
