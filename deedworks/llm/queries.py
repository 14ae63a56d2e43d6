"""Queries that run each operator over a full stored corpus with production settings."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import sql_literal
from deedworks.llm.divergence import compute_source_divergence
from deedworks.llm.documents import (
    WHITESPACE_CHARS,
    ROW_KEY,
    read_documents,
    read_labels,
)
from deedworks.llm.exact_dedup import find_exact_duplicates
from deedworks.llm.jaccard_join import cluster_near_duplicates
from deedworks.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from deedworks.llm.packing import chunk_documents, pack_pieces
from deedworks.llm.passage_dedup import remove_repeated_passages
from deedworks.llm.piece_lattice import encode_pieces
from deedworks.llm.quality_rules import score_quality
from deedworks.llm.resampling import resample_by_labels
from deedworks.llm.sanitise import IDENTIFIER_PATTERNS, sanitise
from deedworks.llm.suffix_dedup import remove_repeated_bytes
from deedworks.llm.token_counts import count_tokens
from deedworks.llm.tokenizing import get_vocabulary_path
from deedworks.operators.staging import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, PII span digest, all spans as kind:start:end, and masked text."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    identifier_spans = format_spans("filter(spans, span -> span.kind != 'term')")
    return sanitise(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_spans, IDENTIFIER_PATTERNS),
        f"sha2({identifier_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        count_spans("term"),
        "sanitised",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting documents labelled good, and whether it is sampled."""
    return resample_by_labels(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).verdicts


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the limit. The cache starts empty."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        get_vocabulary_path(COUNTING_VOCABULARY),
        new_scratch_path(spark, "counts"),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, a digest of the decoded text, and whether it round-trips."""
    return encode_pieces(
        read_documents(spark, data_dir), get_vocabulary_path(PIECE_MODEL), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(text, 256) AS decoded_sha256",
        f"row_key = {ROW_KEY} AS round_trip",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, base check result, keep decision and quality score."""
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of each remaining text."""
    irregular_whitespace = sql_literal(rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]")
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(trim(regexp_replace(kept_text, {irregular_whitespace}, ' ')), 256) AS kept_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return byte and span counts and a digest of each remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed 4,096-token sequence."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), get_vocabulary_path(PACKING_VOCABULARY), END_ID
    )
    return pack_pieces(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at a word 5-gram Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop("row_key")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents; return line counts and a digest of each remaining text."""
    docs = read_documents(spark, data_dir)
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its top 200 overrepresented terms."""
    return compute_source_divergence(read_documents(spark, data_dir))
