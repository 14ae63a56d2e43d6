"""Tests for binary fuse filters, snapshots and exact deduplication."""

import numpy as np
import pytest

from deedworks.llm.definitions import EXACT_DUPLICATES_SQL
from deedworks.llm.exact_dedup import Snapshot, find_exact_duplicates, deduplicate_batch
from deedworks.llm.fuse_filter import FuseFilter
from deedworks.llm.queries import exact_duplicates
from deedworks.sources.filesystem import Folder
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_documents_df, make_edge_case_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64),
        [size],
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 0.006
    assert size < 100_000 or 8 * len(fuse_filter.cells) / size < 9.5


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_cases_match_brute_force_regardless_of_batch_count(spark, batches):
    rows = make_edge_case_rows() + [
        (20, "ab c"),
        (21, "a bc"),
        (22, "ab c"),
        (23, "Ab c"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows), batches)
    assert_rows_equal(
        result_df.select(*DEDUP_COLUMNS), brute_force.group_exact_duplicates(rows)
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_byte_comparison_rejects_false_positives_and_hash_collisions(spark, tmp_path):
    stored = Snapshot.write(
        make_documents_df(spark, ((n, f"text {n}") for n in range(100))),
        f"{tmp_path}/old",
    )
    incoming = Snapshot.write(
        make_documents_df(spark, ((n, f"text{n}") for n in range(90, 5000))),
        f"{tmp_path}/new",
    )
    assert 10 < stored.screen(incoming).count() < 60
    assert stored.holds(incoming).count() == 10
    plan = stored.holds(incoming)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2

    # Simulate hash collisions by changing the content while keeping the digest.
    incoming.entries = incoming.entries.selectExpr(
        "digest", "concat(content, X'21') AS content"
    )
    assert stored.holds(incoming).count() == 0


def test_deduplicates_batch_against_immutable_snapshot(spark, tmp_path):
    path = f"{tmp_path}/monday"
    Snapshot.write(
        make_documents_df(spark, [(1, "old  news"), (2, "old news"), (3, "short")]),
        path,
    )
    batch_df = make_documents_df(
        spark, [(10, "oldnews"), (11, "s h o r t"), (12, "fresh"), (13, "fresh")]
    )
    result_df = find_exact_duplicates(
        batch_df, batches=1, history=[Snapshot(spark, path)]
    )
    assert_rows_equal(
        result_df.select(*DEDUP_COLUMNS),
        [(10, 1, 3, False), (11, 11, 2, True), (12, 12, 2, True), (13, 12, 2, False)],
    )
    with pytest.raises(FileExistsError):
        Snapshot.write(batch_df, path)
    assert Snapshot(spark, path).entries.count() == 2


def test_incremental_dedup_matches_full_recompute(spark, tmp_path):
    batches = [
        make_edge_case_rows()[::2] + [(20, "ab c")],
        [],
        make_edge_case_rows() + [(21, "a b c"), (22, "only here")],
    ]
    previous_rows = []
    for batch_id, rows in enumerate(batches):
        result_df = deduplicate_batch(
            make_documents_df(spark, rows), f"{tmp_path}/archive", batch_id
        )
        assert_rows_equal(
            result_df.select(*DEDUP_COLUMNS),
            brute_force.group_exact_duplicates(previous_rows + rows)[
                len(previous_rows) :
            ],
        )
        previous_rows += rows
    assert_rows_equal(
        result_df.filter("doc_id IN (21, 22)").select("doc_id", "seen_before"),
        [(21, True), (22, False)],
    )


def test_batch_retry_and_replay_are_idempotent(spark, tmp_path, monkeypatch):
    def fail_manifest_write(*_):
        raise OSError("stopped before the manifest")

    def run_batch(rows, batch_id):
        return deduplicate_batch(
            make_documents_df(spark, rows), str(tmp_path), batch_id
        ).select(*DEDUP_COLUMNS, "seen_before")

    failing_folder_cls = type(
        "StoppingFolder", (Folder,), {"create_text": fail_manifest_write}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("deedworks.llm.exact_dedup.Folder", failing_folder_cls)
        run_batch([(1, "old news")], 9)
    assert_rows_equal(run_batch([(1, "old news")], 9), [(1, 1, 1, True, False)])
    assert_rows_equal(run_batch([(2, "oldnews")], 10), [(2, 1, 2, False, True)])
    assert_rows_equal(run_batch([(1, "old news")], 9), [(1, 1, 1, True, False)])
    assert len(list(tmp_path.glob("*/snapshot.json"))) == 2


def test_query_matches_reference_sql(spark, larger_dir, defined_rows):
    assert_rows_equal(
        exact_duplicates(spark, larger_dir), defined_rows(EXACT_DUPLICATES_SQL)
    )
