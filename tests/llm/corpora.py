"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMNS = (
    "words lines spans span digest content row_key row_hash text_no rank kept ids start length offset"
    " sequence_id quality votes copies place found carried n_words identifiers _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "an ble er ha in ol qué ra st th ü wo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    for i in range(9, num_words, 10):
        words[i - 9], words[i] = words[i - 9].capitalize(), words[i] + "."
    return "".join(
        word + ("\n" if i % 30 == 29 else " ") for i, word in enumerate(words)
    ).rstrip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random words replaced, dropped or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[f"x{rng.choice('abcdefgh')}"], [], [words[i]] * 2]
        )
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows with null IDs and texts, blank, very long and unspaced texts, ties, and duplicate rows and IDs."""
    shared_text = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, shared_text),
        (5, shared_text),
        (6, shared_text.replace(" ", "  ")),
        (7, generate_text(2, 80)),
        (7, generate_text(2, 80)),
        (8, generate_text(3, 70)),
        (8, generate_text(4, 70)),
        (None, shared_text),
        (None, generate_text(5, 90)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, generate_text(6, 40_000) + " " + shared_text),
        (9, "a" * 30_000),
        (10, "日本語のテキスト 😀 é İß ﻿\x00 <|endoftext|> it's\r\n\r\n  end " * 6),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with null metadata and extra columns that collide with internal names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    extra_columns = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def load_document_rows(data_dir: str) -> Rows:
    """Load the ID and text of each document in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_quality_labels(data_dir: str) -> dict[int, int]:
    """Load the quality labels in ``data_dir``, keyed by document ID."""
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts. Lists are compared as tuples."""
    actual_counts = Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in actual.collect()
    )
    expected_counts = Counter(expected)
    unexpected, missing = (
        [repr(row)[:300] for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not unexpected and not missing, f"surplus {unexpected}\nmissing {missing}"
