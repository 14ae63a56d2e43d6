"""Tests for line-level deduplication using keep bitmaps."""

import random
import string

import pytest
import xxhash

from deedworks.llm import line_dedup
from deedworks.llm.definitions import REPEATED_LINES_SQL
from deedworks.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from deedworks.llm.queries import repeated_lines
from tests.builders import get_executed_plan
from tests.llm.corpora import assert_rows_equal, make_documents_df, make_edge_case_rows

FOOTER = "All rights reserved"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_duplicate_lines(rows, min_key_length=10) -> list[tuple]:
    def get_sort_key(row):
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
        )
        return row[0] is None, row[0] or 0, text_hash

    def normalise(line):
        return line.strip(string.whitespace).translate(ASCII_LOWERCASE_TABLE)

    first_doc_by_line = {}
    for row in sorted(rows, key=get_sort_key, reverse=True):
        first_doc_by_line |= dict.fromkeys(
            map(normalise, (row[1] or "").split("\n")), get_sort_key(row)
        )
    result = []
    for row in rows:
        lines, doc_key = (row[1] or "").split("\n"), get_sort_key(row)
        kept_lines = [
            line
            for line in lines
            if len(normalise(line)) < min_key_length
            or first_doc_by_line[normalise(line)] == doc_key
        ]
        result.append(
            (row[0], len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


@pytest.mark.parametrize("shortest_key", [10, 0])
def test_kept_lines_match_brute_force(spark, shortest_key):
    rng = random.Random(1)
    line_variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\v\f\r",
        f"\xa0{FOOTER}",
        f"{FOOTER}\x00",
    ]
    line_variants += ["ÉTÉ À PARIS", "été à paris"]
    line_variants += [
        "ÉtÉ À paris",
        "123456789",
        " 123456789 ",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "",
        "\r",
    ]
    line_pool = line_variants + [f"line number {n}" for n in range(2000)]
    texts = [
        "\n".join(rng.choices(line_pool, k=size))
        for size in [1, 2, 5, 62, 63, 64, 126, 127] * 6
    ]
    texts += ["\n".join(rng.choices(line_variants, k=4)) for _ in range(60)]
    rows = make_edge_case_rows() + list(enumerate(texts + texts[:8], 100))
    docs = make_documents_df(spark, rows)
    assert_rows_equal(
        apply_bitmaps(docs, build_keep_bitmaps(docs, shortest_key)),
        remove_duplicate_lines(rows, shortest_key),
    )


def test_bitmaps_store_no_text_and_are_run_length_encoded(spark):
    unique_lines = [f"line number {n}" for n in range(6300)]
    rows = [
        (1, f"{FOOTER}\nshort\n{FOOTER}"),
        (2, f"{FOOTER}\nshort"),
        (3, "\n".join([*unique_lines, *[FOOTER] * 189, "x"])),
    ]
    bitmaps = build_keep_bitmaps(make_documents_df(spark, rows))
    assert_rows_equal(
        bitmaps.drop("text_hash"),
        [(1, 3, 0, (0b111,)), (2, 2, 1, (0b10,)), (3, 6490, 189, (-201, -6, 1))],
    )
    edited_df = make_documents_df(spark, [rows[2], (2, f"{FOOTER}\nedited")])
    expected = [(3, "\n".join([*unique_lines, "x"])), (2, f"{FOOTER}\nedited")]
    assert_rows_equal(
        apply_bitmaps(edited_df, bitmaps).select("doc_id", "kept_text"), expected
    )


def test_first_occurrence_plan_uses_range_partitioning_and_window_group_limit(spark):
    lines = line_dedup._hash_lines(make_documents_df(spark, [(1, FOOTER)]), 10)
    plan = get_executed_plan(
        line_dedup._keep_first_occurrences(lines, "high", "low")
    ).split("Initial Plan")[0]
    assert "rangepartitioning" in plan and "WindowGroupLimit" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_line_shared_by_all_documents_is_kept_only_in_first(spark):
    docs = make_documents_df(
        spark,
        (
            (doc_id, f"{FOOTER}\nonly in document {doc_id}")
            for doc_id in range(5000, 0, -1)
        ),
    )
    assert_rows_equal(
        build_keep_bitmaps(docs).filter("n_dropped != 1").select("doc_id", "n_dropped"),
        [(1, 0)],
    )


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0


def test_query_matches_reference_sql(spark, larger_dir, defined_rows):
    assert_rows_equal(
        repeated_lines(spark, larger_dir), defined_rows(REPEATED_LINES_SQL)
    )
