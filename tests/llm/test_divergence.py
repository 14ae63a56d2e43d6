"""Tests for the vocabulary divergence audit across sources."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedworks.llm.definitions import SOURCE_DIVERGENCE_SQL
from deedworks.llm.divergence import compute_source_divergence, compute_scaled_weights
from deedworks.llm.queries import source_divergence
from tests.llm.corpora import assert_rows_equal, make_edge_case_rows, generate_text


def make_corpus_df(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    return docs.withColumns(
        dict.fromkeys(["term", "count", "shard", "part", "rank"], lit("clash"))
    )


def reference_divergence_audit(rows, top_terms: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][(source or "").encode()].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_weights(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    result = []
    for lang, sources in term_counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        baseline, source_weights = compute_weights(
            sum(sources.values(), Counter()), vocab
        ), {s: compute_weights(c, vocab) for s, c in sources.items()}
        for source, p in source_weights.items():
            pairs = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for name, q in source_weights.items()
                if name != source
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocab
                if sources[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-score, item) for item, score in scores.items())[
                    :limit
                ]
                result += [
                    (lang, source.decode(), part, i.decode(), -v, rank)
                    for rank, (v, i) in enumerate(ranked, 1)
                ]
    return result


@pytest.mark.parametrize(("shards", "pending_rows"), [(1, 1 << 19), (13, 50)])
def test_divergence_matches_brute_force_regardless_of_sharding(
    spark, monkeypatch, shards, pending_rows
):
    monkeypatch.setattr("deedworks.llm.divergence._PENDING_ROWS", pending_rows)
    monkeypatch.setattr("deedworks.llm.divergence._SLICE_BYTES", 40 * pending_rows)
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "a", "é", "￿", "😀", "", None]
    texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(seed, 40) for seed in range(150)
    ]
    texts += ["ÉTÉ été Été it's x1y @A[b`c{D\x7fe ￿ 😀 a\xa0b"] * 12
    rows = [
        (rng.choice(["en", "en", "", None]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [
        ("en", "silent", "1 2 3"),
        ("rare", "a", "once"),
        ("rare", "b", "once once once"),
        ("rare", "c", None),
    ]
    rows += [("alone", "a", "the same")] * 3 + [
        ("tied", "a", "😀 ￿ z b a"),
        ("tied", "b", "q"),
    ] * 3
    assert_rows_equal(
        compute_source_divergence(
            make_corpus_df(spark, rows), top_terms=4, shards=shards
        ),
        reference_divergence_audit(rows, 4),
    )


def test_scaled_weights_are_exact_for_large_counts():
    counts = [0, 1, 10**10, 3 * 10**14 - 1, 9 * 10**15 - 1]
    total = 9 * 10**15
    assert compute_scaled_weights(np.array(counts), total).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [(None, "a", ""), (None, "b", "?")]]
)
def test_handles_input_without_terms(spark, rows):
    assert_rows_equal(
        compute_source_divergence(make_corpus_df(spark, rows)),
        reference_divergence_audit(rows, 200),
    )


def test_query_matches_reference_sql(spark, larger_dir, defined_rows):
    assert_rows_equal(
        source_divergence(spark, larger_dir), defined_rows(SOURCE_DIVERGENCE_SQL)
    )
