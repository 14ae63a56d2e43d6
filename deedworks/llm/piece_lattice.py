"""SentencePiece encoding over a lattice built with joins, and the matching decoder.

The corpus is reduced to its distinct words. Their substrings are joined to the piece table, the
matching edges are grouped by word, and a higher-order aggregate runs Viterbi over them. The results
are mapped back to the texts in two ways: a bounded number of the most frequent words, which would be
hot join keys, are broadcast, and all others are joined to the documents that contain them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, length, xxhash64

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import to_binary_array, split_batches
from deedworks.llm.documents import ROW_KEY, sql_let, select_texts
from deedworks.llm.piece_model import PieceModel
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage_with_metrics
from deedworks.session import override_conf

MAX_FREQUENT_WORDS = 1 << 19

# Longer words are joined regardless of frequency, which also bounds the broadcast size in bytes.
_BROADCAST_WORD_BYTES = 96
_WORDS_PER_TASK = 16_384
_BYTES_PER_TASK = 16 * _WORDS_PER_TASK
_SLICE_BYTES = 4 << 20
_ID_BYTES = 4

# Length of the suffix used to look up the maximum length of a piece ending at a given position.
_ENDING = 3

# Each path step is packed into one integer. From high to low bits: path score, inverted start, piece id.
_ID_BITS, _START_BITS = 21, 7
_SCORE_UNIT = 1 << (_ID_BITS + _START_BITS)
_MAX_START = (1 << _START_BITS) - 1
_STEPS_PER_NAT = 1 << 21
_EMPTY_SEGMENTS = "CAST(array() AS array<array<bigint>>)"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    frequent_words: int = MAX_FREQUENT_WORDS,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the piece ``ids`` for each row, matching the SentencePiece library.

    No BOS or EOS id is added, so an empty text has no ids. Out-of-vocabulary characters fall back to
    byte pieces. BPE ties go to the leftmost merge; unigram ties go to the path with the longer last
    piece. Rows with a null ``doc_id`` are kept, and duplicate rows are each encoded.
    At most ``frequent_words`` words are broadcast. ``decode`` adds the ``text`` column of
    ``decode_pieces`` in the same pass, for round-trip checks.
    """
    sc = docs.sparkSession.sparkContext
    model = PieceModel(model_path)
    texts = (
        select_texts(docs)
        .selectExpr("*", f"{ROW_KEY} AS row_key")
        .withColumn("row_hash", xxhash64("row_key"))
    )
    word_counts = texts.select("text").mapInArrow(
        partial(_count_words, model), "word binary, uses bigint"
    )
    # Each task has few enough words to group their edges in memory, so avoid the sort-based fallback.
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * _WORDS_PER_TASK
        )
    }
    with override_conf(docs.sparkSession, hash_agg_conf):
        lexicon = _build_lexicon(word_counts, model)
    is_short = length("word") <= _BROADCAST_WORD_BYTES
    is_frequent = is_short & (
        col("uses") >= _find_frequency_threshold(lexicon, frequent_words)
    )
    frequent = sc.broadcast(
        lexicon.filter(is_frequent).select("word", "ids").toArrow().combine_chunks()
    )
    rare_words = texts.select("row_hash", "text").mapInArrow(
        partial(_list_rare_words, model, frequent), "row_hash bigint, word binary"
    )
    # Compressing prose with zstd makes the shuffle a third smaller than with Spark's default codec.
    packed = texts.mapInArrow(
        _compress_texts,
        "doc_id bigint, row_key string, row_hash bigint, text binary, size int",
    )
    joined = packed.join(
        _collect_rare_words_by_row(rare_words, lexicon.filter(~is_frequent)),
        "row_hash",
        "left",
    )
    schema = "doc_id bigint, row_key string, ids array<int>" + ", text string" * decode
    return joined.drop("row_hash").mapInArrow(
        partial(_assemble_token_ids, model, frequent, decode), schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column; a null or empty array decodes to an empty string.

    Control pieces are skipped, invalid UTF-8 becomes U+FFFD, and null or out-of-vocabulary ids are treated
    as the unknown piece. A round trip returns the normalised text, except that SentencePiece's whitespace
    marker U+2581 decodes to a space.
    """
    model = PieceModel(model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.spell(ids)

    return encoded.withColumn("text", decode_ids("ids"))


def best_paths(words: DataFrame, model: PieceModel, tasks: int) -> DataFrame:
    """Add the ``ids`` of the best segmentation of each distinct, non-empty ``word``, however long.

    ``aggregate`` copies its accumulator at every step, so words are processed in segments. Each segment is seeded
    with the last steps of the previous one and uses positions relative to them. Most words fit in one segment.
    """
    # Safe to broadcast: both tables are bounded by the model file size, regardless of the corpus.
    pieces = broadcast(words.sparkSession.createDataFrame(model.table()))
    suffixes = broadcast(words.sparkSession.createDataFrame(model.endings(_ENDING)))
    max_piece_len = max(map(len, model.pieces))
    segment_len = _MAX_START - max_piece_len
    if segment_len <= max_piece_len:
        raise ValueError(
            f"need a model whose pieces have at most {_MAX_START // 2} characters"
        )
    segments = sql_let(
        f"""transform(parts, (part, at) -> struct(
            at AS stretch, concat(right(coalesce(get(parts, at - 1), ''), {max_piece_len}), part) AS text,
            if(at = 0, struct({", ".join(words.columns)}), NULL) AS whole))""",
        parts=f"if(length(word) <= {segment_len}, array(word), regexp_extract_all(word, '(?s).{{1,{segment_len}}}', 0))",
    )
    # Repartition by word before exploding, so grouping the edges needs no further shuffle.
    keyed = words.withColumn(
        "key", expr("if(octet_length(word) < 64, word, sha2(word, 256))")
    )
    substrings = (
        keyed.repartition(tasks, "key")
        .selectExpr("key", f"inline({segments})")
        .selectExpr(
            "*",
            f"explode(sequence(if(stretch = 0, 0, {max_piece_len}) + 1, length(text))) AS stop",
        )
        .selectExpr(
            "*",
            f"if(stop < {_ENDING}, NULL, substring(text, stop - {_ENDING - 1}, {_ENDING})) AS ending",
        )
        .join(suffixes, "ending", "left")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - coalesce(reach, {_ENDING - 1}), 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(text, start + 1, stop - start) AS piece")
    )
    if model.is_bpe:
        score, carried_step = "coalesce(score, -1)", "step"
        can_merge = "best[edge.back] >= edge.low AND best[edge.back] < edge.high"
        # Edges with the same end position are sorted by descending score, so the first valid one is the best.
        update_best = f"if(edge.stop = size(best) AND {can_merge}, array_append(best, edge.step), best)"
        edge_fields = f"""stop - coalesce(tail, 1) AS back,
            coalesce(low, -1) * {_SCORE_UNIT}L AS low,
            (coalesce(high, {model.size}) + 1) * {_SCORE_UNIT}L AS high"""
    else:
        # Match SentencePiece's penalty for out-of-vocabulary characters.
        unknown_score = min(score for _, score in model.pieces.values()) - 10
        score = f"bigint(coalesce(score, {unknown_score}D) * {_STEPS_PER_NAT})"
        candidate = f"(best[edge.start] & {-_SCORE_UNIT}L) + edge.step"
        update_best = f"""CASE
            WHEN edge.stop = size(best) THEN array_append(best, {candidate})
            WHEN {candidate} > best[edge.stop] THEN array_append(slice(best, 1, edge.stop), {candidate})
            ELSE best
        END"""
        edge_fields = "start"
        carried_step = f"step - (element_at(done[0], -1) & {-_SCORE_UNIT}L)"

    # Out-of-vocabulary characters are edges too. Their ids encode the code point until the final byte fallback.
    edges = substrings.join(pieces, "piece", "left").filter(
        "id IS NOT NULL OR stop - start = 1"
    )
    step = f"""{score} * {_SCORE_UNIT}L + shiftleft({_MAX_START} - start, {_ID_BITS})
        + coalesce(id, {model.size} + ascii(piece))"""
    edge = f"struct(-shiftleft(stretch, {_START_BITS}) - stop AS earliness, {step} AS step, stop, {edge_fields})"
    edge_rows = edges.select(
        "key", *aliased_exprs(edge=edge, whole="if(stop = 1, whole, NULL)")
    )
    lattices = edge_rows.groupBy("key").agg(
        *aliased_exprs(
            edges="sort_array(collect_list(edge), false)",
            whole="collect_list(whole)[0]",
        )
    )

    # `best[i]` is the last step of the best path to position i; `done` holds `best` per segment, latest first.
    last_steps = f"slice(done[0], {-max_piece_len - 1}, {max_piece_len + 1})"
    initial_best = f"if(size(done) = 0, array(0L), transform({last_steps}, step -> {carried_step}))"
    viterbi = f"""aggregate({_group_edges_by_segment("edges")}, {_EMPTY_SEGMENTS}, (done, own) -> array_prepend(done,
        aggregate(own, {initial_best}, (best, edge) -> {update_best})), done -> {_backtrack_best_path("done", max_piece_len)})"""
    piece_id = f"int(step & {(1 << _ID_BITS) - 1})"
    character = f"decode(unhex(concat('0000FEFF', lpad(hex({piece_id} - {model.size}), 8, '0'))), 'UTF-32')"
    byte_fallback = f"""transform(regexp_extract_all(hex({character}), '..', 0),
        byte -> array({", ".join(map(str, model.byte_ids))})[int(conv(byte, 16, 10))])"""
    ids = f"flatten(transform({viterbi}, step -> if({piece_id} < {model.size}, array({piece_id}), {byte_fallback})))"
    return lattices.selectExpr("whole.*", f"{ids} AS ids")


def _group_edges_by_segment(edges: str) -> str:
    """Build SQL that splits a word's sorted edges into one array per segment."""

    def segment_index(edge: str) -> str:
        return f"shiftright(-{edge}.earliness, {_START_BITS})"

    is_segment_start = f"at = 0 OR {segment_index(f'{edges}[at]')} > {segment_index(f'{edges}[at - 1]')}"
    # Unlike slice, this doesn't copy the whole array first.
    segment_edges = f"transform(sequence(at, coalesce(get(firsts, n + 1), size({edges})) - 1), each -> {edges}[each])"
    grouped = sql_let(
        f"transform(firsts, (at, n) -> {segment_edges})",
        firsts=f"filter(sequence(0, size({edges}) - 1), at -> {is_segment_start})",
    )
    return f"if({segment_index(f'element_at({edges}, -1)')} = 0, array({edges}), {grouped})"


def _backtrack_best_path(done: str, overlap: int) -> str:
    """Build SQL that recovers the best path's steps by backtracking through the segments in ``done``."""

    def unpack_start(step: str) -> str:
        return f"int(shiftright(~{step}, {_ID_BITS}) & {_MAX_START})"

    position = unpack_start("path[0]")
    path = sql_let(
        f"""aggregate({done}[n], slice({done}[n], if(n = 0, 0, {unpack_start("later[0][0]")} - {overlap}) - 1, 1),
            (path, unused) -> if({position} <= border, path, array_prepend(path, {done}[n][{position}])))""",
        border=f"if(n = size({done}) - 1, 0, {overlap})",
    )
    segment_indices = f"sequence(0, size({done}) - 1)"
    return f"flatten(aggregate({segment_indices}, {_EMPTY_SEGMENTS}, (later, n) -> array_prepend(later, {path})))"


@with_scratch_cleanup
def _build_lexicon(counted: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its frequency (``uses``) and piece ``ids``."""
    distinct = counted.groupBy(col("word").cast("string").alias("word")).agg(
        *aliased_exprs(uses="sum(uses)")
    )
    num_tasks_expr = f"ceil(greatest(count(*) / {_WORDS_PER_TASK}, sum(octet_length(word)) / {_BYTES_PER_TASK}))"
    words, metrics = stage_with_metrics(distinct, "words", tasks=num_tasks_expr)
    num_tasks = max(
        metrics["tasks"], counted.sparkSession.sparkContext.defaultParallelism
    )
    return best_paths(words, model, num_tasks).selectExpr(
        "binary(word) AS word", "uses", "ids"
    )


def _find_frequency_threshold(lexicon: DataFrame, limit: int) -> int:
    """Return the smallest power of two (at least 2) such that at most ``limit`` words have that frequency or more."""
    buckets = dict(lexicon.groupBy(expr("length(bin(uses))")).count().collect())
    return next(
        1 << bits
        for bits in range(1, 63)
        if sum(n for width, n in buckets.items() if width > bits) <= limit
    )


@with_scratch_cleanup
def _collect_rare_words_by_row(wanted: DataFrame, lexicon: DataFrame) -> DataFrame:
    joined = null_safe_join(wanted, lexicon, ["word"], "inner")
    return (
        joined.repartition("row_hash")
        .groupBy("row_hash")
        .agg(*aliased_exprs(rare="collect_list(struct(word, ids))"))
    )


def _count_words(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words = model.words(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "uses": np.bincount(words.codes)}
        )


def _list_rare_words(
    model: PieceModel, frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words = model.words(batch["text"])
        rare_idx = np.flatnonzero(
            (_lookup_word_indices(words.distinct, frequent.value["word"]) < 0)[
                words.codes
            ]
        )
        row = np.searchsorted(words.bounds, rare_idx, "right") - 1
        code, row = np.divmod(
            np.unique(words.codes[rare_idx].astype(np.int64) * len(batch) + row),
            len(batch),
        )
        yield pa.record_batch(
            {"row_hash": batch["row_hash"].take(row), "word": words.distinct.take(code)}
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in split_batches(batches):
        compressed = pa.array(
            [codec.compress(text.as_buffer(), asbytes=True) for text in batch["text"]]
        )
        yield batch.drop_columns("text").append_column(
            "text", compressed
        ).append_column("size", pc.binary_length(batch["text"]))


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in split_batches(batches, _SLICE_BYTES, size="size"):
        compressed = zip(batch["text"].to_pylist(), batch["size"].to_pylist())
        texts = pa.array(
            [codec.decompress(text, size, asbytes=True) for text, size in compressed]
        )
        yield batch.drop_columns("text").append_column("text", texts.view(pa.string()))


def _assemble_token_ids(
    model: PieceModel,
    frequent: Broadcast,
    decode: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = frequent.value.schema
    for batch in _decompress_texts(batches):
        words = model.words(batch["text"])
        lookup = pa.concat_tables(
            [
                frequent.value,
                pa.Table.from_struct_array(batch["rare"].flatten()).cast(schema),
            ]
        )
        indices = _lookup_word_indices(words.distinct, lookup["word"])
        if len(missing := words.distinct.filter(indices < 0)):
            raise LookupError(
                f"{len(missing)} words have no path through the lattice; did the texts change?"
            )
        ids = lookup["ids"].take(indices).combine_chunks()
        packed_ids = to_binary_array(
            ids.flatten().to_numpy().view(np.uint8), ids.offsets.to_numpy() * _ID_BYTES
        )
        data, offsets = words.substitute(packed_ids)
        id_lists = pa.ListArray.from_arrays(
            (offsets // _ID_BYTES).astype(np.int32), data.view(np.int32)
        )
        result = batch.select(["doc_id", "row_key"]).append_column("ids", id_lists)
        yield result.append_column("text", model.spell(id_lists)) if decode else result


def _lookup_word_indices(words: pa.Array, known_words: pa.ChunkedArray) -> np.ndarray:
    """Return each distinct word's index in ``known_words``, or -1. Only the smaller side, ``words``, is indexed."""
    matches = pc.index_in(known_words, words).fill_null(len(words)).to_numpy()
    indices = np.full(len(words) + 1, -1)
    indices[matches] = np.arange(len(matches))
    return indices[:-1]
