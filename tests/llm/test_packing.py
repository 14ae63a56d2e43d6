"""Tests for harmonic bin packing of token sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from deedworks.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    compute_piece_lengths,
)
from deedworks.llm.queries import END_ID, PACKING_VOCABULARY, packed_pieces
from deedworks.llm.tokenizing import get_vocabulary_path
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_rows,
    load_document_rows,
)


def encode_documents(rows) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, END_ID], "<u4").tobytes() for encoding in encodings
    ]


def validate_and_group_sequences(
    pieces: list[Row], capacity: int
) -> dict[int, list[Row]]:
    """Group pieces by sequence in offset order, validating contiguity, capacity and size class."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
        if size_class := sequence[0].size_class:
            assert [capacity // piece.length for piece in sequence] == [
                size_class
            ] * size_class
    return sequences


def test_documents_are_split_only_to_fit_capacity_or_limit_padding():
    assert compute_piece_lengths(4096, 4096, 1 / 32) == [4096]
    assert compute_piece_lengths(2000, 4096, 1 / 32) == [2000]
    assert compute_piece_lengths(4096 + 3100, 4096, 1 / 32) == [4096, 2048, 1024, 28]
    assert compute_piece_lengths(4096 + 3100, 4096, 1) == [4096, 3100]


def test_query_packs_every_token_once_with_little_padding(spark, larger_dir):
    rows = load_document_rows(larger_dir)
    pieces = packed_pieces(spark, larger_dir).collect()
    encoded_docs = dict(zip(dict(rows), encode_documents(rows)))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_bytes = encoded_docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_bytes) // 4,
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * packed_counts[piece.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in encoded_docs.items()
    }
    assert (
        packed_counts.total() / (4096 * len(validate_and_group_sequences(pieces, 4096)))
        > 0.98
    )


def test_edge_cases_pack_and_assemble_across_lanes_regardless_of_partitioning(spark):
    rows = make_edge_case_rows()
    chunked_df = chunk_documents(
        make_documents_df(spark, rows),
        get_vocabulary_path(PACKING_VOCABULARY),
        END_ID,
        capacity=256,
    )
    packed_df = pack_pieces(chunked_df, 256, pieces_per_lane=40)
    pieces = packed_df.collect()
    expected = []
    for (doc_id, _), token_bytes in zip(rows, encode_documents(rows)):
        lengths = compute_piece_lengths(len(token_bytes) // 4, 256, 1 / 32)
        starts = accumulate(lengths, initial=0)
        expected += [
            (doc_id, start, token_bytes[4 * start : 4 * (start + length)])
            for start, length in zip(starts, lengths)
        ]
    assert_rows_equal(packed_df.select("doc_id", "start", "ids"), expected)
    sequences = validate_and_group_sequences(pieces, 256)
    expected_sequences = (
        (sequence_id, b"".join(piece.ids for piece in sequence))
        for sequence_id, sequence in sequences.items()
    )
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected_sequences
    )
    assert_rows_equal(
        pack_pieces(chunked_df.repartition(5), 256, pieces_per_lane=40),
        map(tuple, pieces),
    )
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(chunked_df, 255)


def test_lanes_are_evenly_distributed_across_partitions(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = spark.range(2 * num_partitions * 50).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 200 AS length"
    )
    packed_df = pack_pieces(pieces, 256, pieces_per_lane=50)
    partition_lanes = set(
        packed_df.selectExpr(
            "spark_partition_id()", "shiftright(sequence_id, 32)"
        ).collect()
    )
    assert Counter(
        partition_id for partition_id, _ in partition_lanes
    ) == dict.fromkeys(range(num_partitions), 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    packed_df = pack_pieces(
        chunk_documents(
            make_documents_df(spark, rows),
            get_vocabulary_path(PACKING_VOCABULARY),
            END_ID,
        )
    )
    assert_rows_equal(
        packed_df.select("doc_id", "ids", "offset"), [(1, b"\x02\0\0\0", 0)] * len(rows)
    )
