"""Tests for word-level passage deduplication and byte-level substring deduplication."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from deedworks.llm import suffix_dedup
from deedworks.llm.definitions import REPEATED_PASSAGES_SQL
from deedworks.llm.passage_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from deedworks.llm.queries import repeated_bytes, repeated_passages
from deedworks.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
)

KEPT_WORDS_EXPR = (
    r"array_join(regexp_extract_all(kept_text, '[^\\x20\\x09-\\x0D]+', 0), ' ')"
)


def make_spliced_sequences(source, slice_lengths: range, seed: int, count: int) -> list:
    """Build sequences from random slices of ``source``, so that matches start and end at arbitrary offsets."""
    rng = random.Random(seed)
    starts_per_sequence = [rng.choices(range(len(source)), k=3) for _ in range(count)]
    return [
        [
            item
            for start in starts
            for item in source[start : start + rng.choice(slice_lengths)]
        ]
        for starts in starts_per_sequence
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [50, 4])
def test_passage_dedup_matches_brute_force(spark, window):
    texts = [
        " ".join(words)
        for words in make_spliced_sequences(
            generate_text(9, 1500).split(), range(40, 90), 1, 60
        )
    ]
    for shift in range(32):
        for length in (49, 50):
            passage = generate_text(1000 + 2 * shift + length, length)
            texts += [
                f"{passage} {generate_text(2000 + shift, 5)}",
                f"{generate_text(3000 + shift, shift)} {passage}",
            ]
    texts += [f"{generate_text(7, 60)} {generate_text(7, 60)}", "la " * 200, "la " * 70]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_removed", KEPT_WORDS_EXPR),
        brute_force.remove_duplicate_passages(rows, window),
    )


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(2, "é\n\na  b\tc  z"), (1, "a b c")]), window=3
    )
    assert_rows_equal(
        result_df, [(1, 3, 0, (), "a b c"), (2, 5, 3, ((4, 10),), "é\n\n  z")]
    )


@pytest.mark.parametrize(("length", "crowded"), [(200, 1024), (200, 2), (16, 30)])
def test_byte_dedup_matches_brute_force(spark, length, crowded):
    texts = [
        "".join(parts)
        for parts in make_spliced_sequences(
            generate_text(9, 2000), range(150, 300), 2, 80
        )
    ]
    texts += [
        "".join(parts)
        for parts in make_spliced_sequences(
            random.Random(3).choices("ab", k=3000), range(300), 4, 20
        )
    ]
    ascii_text = generate_text(11, 200).encode("ascii", "ignore").decode()
    texts += [
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        f"<{ascii_text[300:500]}>",
        ascii_text[300:500],
    ]
    texts += [
        ascii_text[600:700],
        ascii_text[700:800],
        ascii_text[600:800],
        "z" * 200,
        "y" * 201,
        "ab" * 101,
        "De " * 400,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), length, crowded)
    assert_rows_equal(result_df, brute_force.remove_repeated_byte_spans(rows, length))


def test_prefix_doubling_ties_match_naive_suffix_sort_each_round(spark):
    texts = [
        "".join(parts)
        for parts in make_spliced_sequences(
            generate_text(9, 600), range(150, 300), 2, 20
        )
    ] + ["z" * 400, "ab" * 200]
    batch = pa.record_batch({"text_no": list(range(len(texts))), "text": texts})
    suffixes = pa.Table.from_batches(
        suffix_dedup._compute_initial_ranks(200, iter([batch]))
    )
    phrases = []
    for text in map(str.encode, texts):
        boundaries = suffix_dedup._find_minimizers(
            np.frombuffer(text, np.uint8), np.array([0, len(text)]), 50
        )[2]
        phrases.append(
            [text[start : next_start + 8] for start, next_start in pairwise(boundaries)]
        )

    rounds = list(suffix_dedup._run_prefix_doubling(spark.createDataFrame(suffixes)))
    assert len(rounds) == 7
    for round_index, tied_df in enumerate(rounds):
        starts = [
            (row["text_no"], row["place"])
            for row in suffixes.to_pylist()
            if row["doublings"] >= round_index
        ]
        by_prefix = sorted(
            (phrases[text_no][position : position + 2**round_index], text_no, position)
            for text_no, position in starts
        )
        by_rank = sorted(
            map(tuple, tied_df.select("rank", "text_no", "place").collect())
        )
        expected, actual = (
            sorted(
                [row[1:] for row in group]
                for _, group in groupby(sorted_rows, lambda row: row[0])
            )
            for sorted_rows in (by_prefix, by_rank)
        )
        assert actual == [group for group in expected if len(group) > 1]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "x")]])
def test_handles_empty_input_and_null_or_short_text(spark, remove, rows):
    assert_rows_equal(
        remove(make_documents_df(spark, rows)).select("doc_id", "spans"),
        ((doc_id, ()) for doc_id, _ in rows),
    )


def test_passage_query_matches_reference_sql(spark, larger_dir, defined_rows):
    assert_rows_equal(
        repeated_passages(spark, larger_dir), defined_rows(REPEATED_PASSAGES_SQL)
    )


def test_byte_query_matches_brute_force(spark, given_dir):
    expected = (
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, size, spans, kept_bytes in brute_force.remove_repeated_byte_spans(
            load_document_rows(given_dir), 200
        )
    )
    assert_rows_equal(repeated_bytes(spark, given_dir), expected)
