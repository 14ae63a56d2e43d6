"""Tests for the n-gram Jaccard similarity join."""

import pytest

from deedworks.llm import jaccard_join
from deedworks.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_pairs,
    cluster_near_duplicates,
)
from deedworks.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    perturb_text,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
)

SMALL_BLOCK_CONFIG = SimilarityConfig(block_texts=8, block_grams=2000)


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build distinct texts: a large cluster near the threshold, a chain of edits, and texts sharing a passage."""
    texts = [
        perturb_text(generate_text(20, 200), seed, seed % 5) for seed in range(90)
    ] + [generate_text(21, 150)]
    for seed in range(25):
        texts.append(perturb_text(texts[-1], seed, 2))
    texts += [
        f"{generate_text(22, 100)} {generate_text(30 + size, size)}"
        for size in range(1, 40)
    ]
    return list(enumerate(dict.fromkeys(texts), 100))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_meets_target_recall_with_fewest_bands(threshold):
    similarity = SimilarityConfig(threshold=threshold)
    bands, rows_per_band = similarity.banding()
    band_miss_prob = 1 - threshold**rows_per_band
    assert (
        band_miss_prob**bands <= 1 - similarity.recall < band_miss_prob ** (bands - 1)
    )
    assert bands * rows_per_band <= similarity.max_hashes


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_BLOCK_CONFIG])
def test_clusters_and_links_match_brute_force_regardless_of_block_size(
    spark, similarity
):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    result_df = cluster_near_duplicates(make_documents_df(spark, rows), similarity)
    assert_rows_equal(result_df.drop("row_key"), brute_force.similarity_classes(rows))


@pytest.mark.parametrize("count_links", [False, True])
def test_large_cluster_matches_brute_force_without_all_pairs_comparison(
    spark, monkeypatch, count_links
):
    cluster_rows = [
        (doc_id, f"{generate_text(23, 60)} {doc_id}") for doc_id in range(1000, 1400)
    ]
    cluster_rows += [
        (1400, cluster_rows[7][1]),
        (1401, f"{generate_text(23, 60)} with eight more words at the very end"),
    ]
    rows = make_near_duplicate_rows() + cluster_rows
    compared_row_count = spark.sparkContext.accumulator(0)
    original_summary = jaccard_join._summary

    def summary_spy(group, similarity):
        compared_row_count.add(len(group))
        return original_summary(group, similarity)

    monkeypatch.setattr(jaccard_join, "_summary", summary_spy)
    result_df = cluster_near_duplicates(
        make_documents_df(spark, rows), SMALL_BLOCK_CONFIG, count_links
    )
    expected = brute_force.similarity_classes(rows)
    assert_rows_equal(
        result_df.drop("row_key"),
        expected if count_links else (row[:2] + row[3:] for row in expected),
    )
    # An all-pairs comparison of the cluster's 50 blocks would process 20,000 rows.
    assert 0 < compared_row_count.value < 4000


def test_pairs_match_brute_force_with_inclusive_threshold(spark):
    words = generate_text(40, 14).split()
    rows = [
        (size, " ".join(words[:size])) for size in (11, 12, 14)
    ] + make_near_duplicate_rows()
    expected = [
        (rows[a][0], rows[b][0], jaccard)
        for (a, b), jaccard in brute_force.similar_rows(rows).items()
    ]
    assert (12, 14, 0.8) in expected
    assert_rows_equal(
        find_similar_pairs(make_documents_df(spark, rows), SMALL_BLOCK_CONFIG), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, rows)).drop("row_key"),
        brute_force.similarity_classes(rows),
    )


def test_query_matches_brute_force(spark, larger_dir):
    assert_rows_equal(
        near_duplicates(spark, larger_dir),
        brute_force.similarity_classes(load_document_rows(larger_dir)),
    )
