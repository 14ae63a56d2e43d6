"""Finding and masking personal data. All names, addresses and numbers are made up for the test."""

import math
import random
import re
from collections import defaultdict

from deedworks.llm import sanitise as sanitising
from deedworks.llm.queries import personal_data
from deedworks.llm.sanitise import IDENTIFIER_PATTERNS, sanitise, sanitise_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
)

BASE_SPANS_EXPR = "transform(filter(spans, s -> s.kind != 'term'), s -> struct(s.kind, s.start, s.end))"


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = "a@b.c @ . - + 1 25 256 0007 +33 (6) 4111111111111111 4111-1111 1.2.3.4 é 😀 \n _ x".split(
        " "
    )
    random_texts = ["".join(rng.choices([*fragments, " "], k=30)) for _ in range(300)]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0" * 40 + "1.2.3.99999999999",
        "7 " * 3000,
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts + edge_cases, 100))
    result_df = sanitise(make_documents_df(spark, rows)).selectExpr(
        "doc_id", BASE_SPANS_EXPR
    )
    assert_rows_equal(
        result_df,
        ((doc_id, tuple(brute_force.find_pii_spans(text))) for doc_id, text in rows),
    )


def test_overlapping_identifiers_share_one_placeholder(spark):
    expected_by_text = {
        "😀 x@1.2.3.4.org,﻿10.0.0.1﻿ or 4111 1111 1111 1111.": "😀 [EMAIL],﻿[IP]﻿ or [CARD].",
        "call +4222222222222 now": "call [PHONE] now",
        "not 4111 1111 1111 1112 or 1.2.3.256": "not 4111 1111 1111 1112 or 1.2.3.256",
    }
    assert_rows_equal(
        sanitise(make_documents_df(spark, enumerate(expected_by_text))).select(
            "doc_id", "sanitised"
        ),
        enumerate(expected_by_text.values()),
    )


def test_terms_are_masked_by_disclosure_score(spark):
    rows = [
        (doc_id, f"only write to the office at the end of {generate_text(doc_id, 8)}")
        for doc_id in range(10, 610)
    ] + [
        (1, "write to Zelvora of Quimbleton at zq@example.org"),
        (2, "zq@example.org the office zelvora Quimbleton"),
        (3, "Zelvora, Quimbleton: zq@example.org " + "the office " * 60 + "Zelvora"),
        (4, "Quimbleton is a village"),
        (5, "only 4471 to b@example.org"),
        (6, "only 4471 to b@example.org"),
    ]
    masked_texts = dict(
        sanitise(make_documents_df(spark, rows)).select("doc_id", "sanitised").collect()
    )
    # Disclosure scores: 1 + ln(3 / 3.5) / ln(606 / 3) = 0.971 for "Zelvora", 0.92 for "Quimbleton", 0.96 for "4471".
    assert masked_texts == dict(rows) | {
        1: "write to [REMOVED] of [NAME] at [EMAIL]",
        2: "[EMAIL] the office [REMOVED] [NAME]",
        3: "[REMOVED], [NAME]: [EMAIL] " + "the office " * 60 + "[REMOVED]",
        5: "only [NUMBER] to [EMAIL]",
        6: "only [NUMBER] to [EMAIL]",
    }
    high_threshold_row = (
        sanitise(make_documents_df(spark, rows), generalise_at=0.95)
        .filter("doc_id = 1")
        .first()
    )
    assert [tuple(span)[:3] for span in high_threshold_row.spans] == [
        ("email", 34, 48),
        ("term", 9, 16),
    ]


def test_disclosure_uses_document_level_cooccurrence(spark):
    filler = "the office " * 60
    rows = [(doc_id, "the office") for doc_id in range(100, 10_079)]
    rows += [
        (doc_id, f"Zelvora {filler}{'the ' * doc_id}zq@example.org")
        for doc_id in range(10)
    ]
    rows += [
        (doc_id, f"Brannock {filler if doc_id > 12 else ''}b@example.org")
        for doc_id in range(10, 20)
    ]
    rows += [(20, f"Quimbleton {filler}once@example.org")]
    first_words = (
        sanitise(make_documents_df(spark, rows))
        .filter("doc_id < 100")
        .selectExpr("doc_id", "split(sanitised, ' ')[0]")
    )
    # Co-occurrence in 10 of 10 documents scores 1 + ln(10 / 10.5) / ln(10000 / 10) = 0.993; 1 of 1 scores 0.956.
    assert_rows_equal(
        first_words, [*((doc_id, "[REMOVED]") for doc_id in range(20)), (20, "[NAME]")]
    )


def test_masked_terms_match_brute_force_pair_scoring(spark):
    rng = random.Random(2)

    def generate_page(num_people: int) -> str:
        person_ids = [int(400 * rng.random() ** 3) for _ in range(num_people)]
        words = [
            word
            for n in person_ids
            for word in (f"u{n}@example.org", f"name{n}")
            if rng.random() < 0.8
        ]
        return " ".join(
            rng.sample(words, len(words))
            + [generate_text(rng.randrange(300), 8).lower()]
        )

    texts = [
        generate_page(num_people)
        for num_people in [0] * 400 + [1, 2, 3] * 100 + [500] * 6
    ]
    rows = list(enumerate(texts + texts[::25]))
    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for doc_id, text in rows:
        for word in text.split():
            (docs_by_entity if "@" in word else docs_by_term)[word].add(doc_id)
    max_disclosure = defaultdict(float)
    for entity_docs in docs_by_entity.values():
        for term, term_docs in docs_by_term.items():
            for doc_id in (shared_docs := entity_docs & term_docs):
                disclosure = 1 + math.log(
                    len(shared_docs) / (len(term_docs) + 0.5)
                ) / math.log(len(rows) / len(entity_docs))
                max_disclosure[doc_id, term] = max(
                    max_disclosure[doc_id, term], disclosure
                )
    for threshold in (0.6, 0.9):
        spans = sanitise(
            make_documents_df(spark, rows), generalise_at=threshold
        ).selectExpr("doc_id", "inline(spans)")
        result_df = spans.filter("kind = 'term'").select("doc_id", "value").distinct()
        assert_rows_equal(
            result_df,
            (
                key
                for key, disclosure in max_disclosure.items()
                if disclosure >= threshold
            ),
        )


def test_masks_every_name_in_large_contact_list(spark):
    contact_list = " ".join(
        [
            *(f"Name{n}" for n in range(5000)),
            *(f"u{n}@example.org" for n in range(5000)),
        ]
    )
    rows = [
        (1, contact_list),
        (2, "the " + contact_list),
        *((doc_id, "the office") for doc_id in range(3, 600)),
    ]
    expected = (
        (doc_id, re.sub(r"Name\d+", "[NAME]", re.sub(r"u\d+@\S+", "[EMAIL]", text)))
        for doc_id, text in rows
    )
    assert_rows_equal(
        sanitise(make_documents_df(spark, rows)).select("doc_id", "sanitised"), expected
    )


def test_contact_lists_with_individual_pages_avoid_pair_explosion(spark, monkeypatch):
    contacts = [f"Name{n} u{n}@example.org" for n in range(2000)]
    pair_counts = []
    original_fn = sanitising._sightings

    def cooccurrence_spy(*dfs):
        result_df = original_fn(*dfs)
        pair_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(sanitising, "_sightings", cooccurrence_spy)
    rows = list(enumerate([*contacts, " ".join(contacts), " ".join(contacts[::-1])]))
    # Co-occurrence in 3 of 3 documents scores 1 + ln(3 / 3.5) / ln(2002 / 3) = 0.976; the lists alone score 0.914.
    expected = (
        (doc_id, re.sub(r"Name\S+ \S+", "[REMOVED] [EMAIL]", text))
        for doc_id, text in rows
    )
    assert_rows_equal(
        sanitise(make_documents_df(spark, rows)).select("doc_id", "sanitised"), expected
    )
    assert pair_counts == [3 * len(contacts)]


def test_masks_long_text_with_many_identifying_terms(spark):
    rows = [
        (0, " ".join(f"the w{n}" for n in range(40_000)) + " a@example.org"),
        *((n, "the") for n in range(1, 99)),
    ]
    assert (
        sanitise(make_documents_df(spark, rows)).filter("doc_id = 0").first().sanitised
        == "the [WORD] " * 40_000 + "[EMAIL]"
    )


def test_masks_identifying_term_far_from_identifier(spark):
    filler = "the office " * 20
    rows = [(doc_id, "the office") for doc_id in range(10, 10_000)]
    rows += [(doc_id, "Zelvora zq@example.org") for doc_id in range(9)] + [
        (9, f"Zelvora {filler}zq@example.org")
    ]
    masked_df = (
        sanitise_documents(make_documents_df(spark, rows))
        .filter("doc_id < 10")
        .select("doc_id", "text")
    )
    assert_rows_equal(
        masked_df,
        [
            *((doc_id, "[REMOVED] [EMAIL]") for doc_id in range(9)),
            (9, f"[REMOVED] {filler}[EMAIL]"),
        ],
    )


def test_handles_long_character_runs_and_many_identifiers(spark):
    rows = [
        (1, "a" * 500_000 + " @ " + "9" * 500_000),
        (2, " ".join(f"u{n}@example.org" for n in range(5000))),
    ]
    expected = [rows[0], (2, " ".join(["[EMAIL]"] * 5000))]
    assert_rows_equal(
        sanitise(make_documents_df(spark, rows)).select("doc_id", "sanitised"), expected
    )


def test_sanitise_documents_preserves_rows_and_columns(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    masked_df = sanitise_documents(docs)
    assert masked_df.columns == docs.columns
    assert_rows_equal(masked_df, map(tuple, docs.collect()))
    assert sanitise(make_documents_df(spark, [])).count() == 0


def test_query_lists_and_hashes_spans_without_python_udfs(spark, larger_dir):
    result_df = personal_data(spark, larger_dir)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in load_document_rows(larger_dir):
        spans, row = brute_force.find_pii_spans(text), rows_by_id[doc_id]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_PATTERNS
        )
        assert row.base_sha256 == brute_force.sha256(
            serialised_spans
        ) and row.spans.startswith(serialised_spans)
        assert not brute_force.find_pii_spans(row.sanitised)
        assert spans or (row.spans, row.sanitised) == ("", text)
    assert any(row.n_term for row in rows_by_id.values())
