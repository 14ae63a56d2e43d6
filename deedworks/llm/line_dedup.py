"""Cross-document line deduplication in pure Spark SQL: drop lines that appear in an earlier document.

Only hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a line's
first document comes first and all later ones are dropped in a streaming pass. The result is a
compressed bitmap per document, which can be stored and applied wherever the texts are read.

Bitmaps use word-aligned hybrid (WAH) encoding (Wu, Otoo and Shoshani, "Optimizing bitmap indices with
efficient compression", 2006). A non-negative (literal) word holds the bits of 63 lines, with the first line
in the lowest bit. The fill word -(2n + b) encodes a run of n words whose bits are all b.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, pmod, rank, xxhash64

from deedworks.functions.expressions import sql_literal, aliased_exprs
from deedworks.llm.documents import sql_let, select_texts
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage

MIN_KEY_LENGTH = 10

_BITS_PER_WORD = 63
_ALL_ONES = f"{(1 << _BITS_PER_WORD) - 1}L"
_NUM_STRIPES = 1024

_ROW_KEYS = ["doc_id", "text_hash"]
_LINES = r"split(text, '\n')"
_STRIPPED_LINE = f"btrim(line, {sql_literal(string.whitespace)})"
# For ASCII text, lower() is equivalent to translate() and much faster.
_LINE_KEY = f"""if(length(stripped) = octet_length(stripped), lower(stripped),
    translate(stripped, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""


@with_scratch_cleanup
def build_keep_bitmaps(
    docs: DataFrame, shortest_key: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and the bitmap ``keep`` for each distinct row.

    Texts are split on line feeds, so a null or empty text is one empty line. A line's key is the line
    trimmed of ASCII whitespace and with A to Z lowercased; keys are compared by a 128-bit hash.
    Lines whose key has at least ``shortest_key`` code points are kept only in the document with the
    smallest id that contains them, including any repeats within it. Null ids sort last, different texts
    with the same id are ordered by their hash, and duplicate rows count as one document.
    """
    lines = stage(_hash_lines(docs, shortest_key), "lines")
    # A line may appear in a third of all documents, so deduplicate within each salt (stripe) first to limit skew.
    salted = lines.filter("high IS NOT NULL").withColumn(
        "stripe", pmod(F.hash(*_ROW_KEYS), _NUM_STRIPES)
    )
    first_occurrences = _keep_first_occurrences(
        _keep_first_occurrences(salted, "high", "low", "stripe"), "high", "low"
    )

    word_expr = f"position div {_BITS_PER_WORD} AS word"
    bit_expr = f"shiftleft(1L, position % {_BITS_PER_WORD})"
    line_bits = lines.selectExpr(
        *_ROW_KEYS,
        word_expr,
        f"if(high IS NULL, {bit_expr}, 0) AS bits",
        f"{bit_expr} AS present",
    )
    line_bits = line_bits.union(
        first_occurrences.selectExpr(*_ROW_KEYS, word_expr, bit_expr, bit_expr)
    )
    bitmap_words = line_bits.groupBy(*_ROW_KEYS, "word").agg(
        *aliased_exprs(bits="bit_or(bits)", present="bit_or(present)")
    )
    return bitmap_words.groupBy(*_ROW_KEYS).agg(
        *aliased_exprs(
            n_lines="sum(bit_count(present))",
            n_dropped="sum(bit_count(present & ~bits))",
            keep=_compress_bitmap("sort_array(collect_list(struct(word, bits))).bits"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` (joined by line feeds) for each input row.
    A row without a matching bitmap, such as one whose text has since changed, keeps all its lines.
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        *_ROW_KEYS, "n_dropped", "keep"
    )
    kept_text_expr = sql_let(
        rf"array_join(filter({_LINES}, (line, at) -> {_is_bit_set('words', 'at')}), '\n')",
        words=_decompress_bitmap("keep"),
    )
    return null_safe_join(
        _with_text_hash(docs), bitmaps_with_drops, _ROW_KEYS
    ).selectExpr(
        "doc_id",
        f"bigint(size({_LINES})) AS n_lines",
        "coalesce(n_dropped, 0) AS n_dropped",
        f"if(keep IS NULL, text, {kept_text_expr}) AS kept_text",
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def _hash_lines(docs: DataFrame, shortest_key: int) -> DataFrame:
    """Return each line's ``position`` and the two halves of its key's hash, which are null if the key is too short."""
    lines = _with_text_hash(docs).selectExpr(
        *_ROW_KEYS, f"posexplode({_LINES}) AS (position, line)"
    )
    line_keys = lines.selectExpr("*", f"{_STRIPPED_LINE} AS stripped").selectExpr(
        *_ROW_KEYS, "position", f"{_LINE_KEY} AS key"
    )
    hash_template = f"if(length(key) < {int(shortest_key)}, NULL, xxhash64({{}}, key))"
    return line_keys.select(
        *_ROW_KEYS,
        "position",
        *aliased_exprs(high=hash_template.format(0), low=hash_template.format(1)),
    )


def _keep_first_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    """Keep only the first document's lines for each value of ``keys``. The window needs no additional shuffle."""
    doc_order = asc_nulls_last("doc_id"), "text_hash"
    sorted_lines = lines.repartitionByRange(*keys).sortWithinPartitions(
        *keys, *doc_order, "position"
    )
    doc_rank = rank().over(Window.partitionBy(*keys).orderBy(*doc_order))
    return sorted_lines.withColumn("place", doc_rank).filter("place = 1").drop("place")


def _compress_bitmap(literal_words: str) -> str:
    """Return a SQL expression that WAH-encodes a non-empty array of literal words."""
    encoded_word = sql_let(
        "if(run = 1, words[start], -(2L * run + (words[start] & 1)))",
        run="coalesce(get(starts, n + 1), size(words)) - start",
    )
    is_run_start = (
        f"NOT (words[at] <=> get(words, at - 1) AND words[at] IN (0, {_ALL_ONES}))"
    )
    return sql_let(
        f"transform(starts, (start, n) -> {encoded_word})",
        words=literal_words,
        starts=f"filter(sequence(0, size(words) - 1), at -> {is_run_start})",
    )


def _decompress_bitmap(bitmap: str) -> str:
    expanded_fill = f"array_repeat((-word & 1) * {_ALL_ONES}, int(-word div 2))"
    return f"flatten(transform({bitmap}, word -> if(word >= 0, array(word), {expanded_fill})))"


def _is_bit_set(words: str, position: str) -> str:
    return f"getbit({words}[int({position} div {_BITS_PER_WORD})], {position} % {_BITS_PER_WORD}) = 1"
