"""Tests for streaming jobs with varying micro-batch boundaries, replayed batches and failures."""

import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from deedworks.session import override_conf
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table
from deedworks.streaming.activity import MonthlyActivity, ParcelLastSale
from deedworks.streaming.intake import FileIntake, LateLines
from deedworks.streaming.raw_deliveries import RawDeliveries
from deedworks.streaming.replay import (
    assign_drops_by_arrival,
    replay,
    scatter_across_drops,
)
from deedworks.streaming.sales import NewBlocks, SaleUpsert
from deedworks.streaming.upserts import UpsertTable
from tests.builders import (
    HEADER,
    format_line,
    make_code_lists,
    deed_fields,
    get_executed_plan,
    make_dataframe,
    make_line,
    collect_sorted_rows,
    staged,
    write_deliveries,
)
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (MonthlyActivity, "stream_monthly_activity"),
        (ParcelLastSale, "stream_parcel_last_sale"),
    ],
)
def test_scattered_lines_are_counted_exactly_once_when_every_batch_is_retried(
    spark, awkward_dir, job, definition
):
    class FailingJob(job):
        """Fail once per batch: before publishing the first batch, and just after publishing each later one."""

        died_in = set()

        def apply(self, batch, store):
            super().apply(batch, store)
            self._die_once(0)

        def handle_batch(self, batch, batch_id):
            super().handle_batch(batch, batch_id)
            self._die_once(batch_id)

        def _die_once(self, batch_id):
            if batch_id not in self.died_in:
                self.died_in.add(batch_id)
                raise OSError("a failure made up for the test")

        def catch_up(self):
            with pytest.raises(StreamingQueryException):
                super().catch_up()
            super().catch_up()

    result_df = replay(
        FailingJob, scatter_across_drops(read_table(spark, awkward_dir, "deed_lines"))
    )
    assert_same_rows(result_df.toArrow(), run_reference_sql(definition, awkward_dir))


def test_higher_priority_files_delete_and_update_sales_while_lower_priority_files_only_insert(
    spark, tmp_path
):
    job = SaleUpsert(spark, "", str(tmp_path), make_code_lists(spark)["sale_natures"])
    deliveries_and_sales = [
        ([make_line(file_name="open.txt")], [(None, 2020)]),
        ([make_line(file_name="extract.txt", **deed_fields("1"))], [("1", 2020)]),
        (
            [
                make_line(
                    file_name="amended.txt",
                    **deed_fields("1"),
                    date_mutation=date(2021, 1, 1),
                )
            ],
            [("1", 2021)],
        ),
        (
            [make_line(), make_line(date_mutation=date(2019, 1, 1))],
            [(None, 2019), ("1", 2021)],
        ),
    ]
    for batch_id, (lines, expected_sales) in enumerate(deliveries_and_sales):
        job.handle_batch(staged(spark, lines), batch_id)
        assert (
            collect_sorted_rows(job.current(), "refdoc", "anneemut") == expected_sales
        )


def test_late_header_reclassifies_assumed_header_as_malformed(spark, tmp_path):
    job = FileIntake(spark, "", str(tmp_path))
    job.max_folders = 2
    batches_and_results = [
        (
            {50: "a line deliberately cut short", 70: format_line(make_line())},
            (1, None, True),
        ),
        ({0: HEADER}, (2, 1, False)),
        ({20: format_line(make_line())}, (3, 2, False)),
    ]
    for batch_id, (lines_by_offset, expected) in enumerate(batches_and_results):
        batch_df = make_dataframe(
            spark,
            "inbox_lines",
            [("a.txt", offset, None, text) for offset, text in lines_by_offset.items()],
        )
        job.handle_batch(job.transform(batch_df), batch_id)
        assert collect_sorted_rows(
            job.current(), "n_lines", "first_bad_line", "valid"
        ) == [expected]


def test_lateness_ignores_files_with_same_arrival_time_across_batches(spark, tmp_path):
    job = LateLines(spark, "", str(tmp_path))
    later_file_fields = {
        "file_name": "c.txt",
        "received_at": datetime(2024, 2, 1, tzinfo=UTC),
    }
    batches = [
        [make_line(date_mutation=date(2020, 11, 28))],
        [make_line(file_name="b.txt", date_mutation=date(2018, 1, 1))],
        [
            make_line(**later_file_fields),
            make_line(**later_file_fields, date_mutation=date(2020, 5, 31)),
        ],
    ]
    for batch_id, lines in enumerate(batches):
        job.handle_batch(staged(spark, lines), batch_id)
    assert collect_sorted_rows(job.current(), "file_name", "frontier", "n_late") == [
        ("a.txt", None, 0),
        ("b.txt", None, 0),
        ("c.txt", date(2020, 11, 28), 1),
    ]


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = UpsertTable("rows", ["key"], max_folders=2)
    for changes in (
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, None), (2, "B")],
        [(3, None)],
        [(1, "A")],
    ):
        table.merge(
            store,
            spark.createDataFrame(changes, "key int, value string"),
            "value IS NULL",
        )
    assert collect_sorted_rows(table.read(store)) == [(1, "A"), (2, "B")]
    assert len(store.folders("rows")) == 2


def test_batch_prunes_history_by_department_and_date(spark, tmp_path):
    def make_batch(departments, days):
        return staged(
            spark,
            [
                make_line(code_departement=code, date_mutation=day)
                for code in departments
                for day in days
            ],
        )

    job = NewBlocks(spark, "", str(tmp_path))
    days = [date(2019, 6, 1), date(2020, 5, 1), date(2020, 6, 1)]
    job.handle_batch(make_batch(["22", "29"], days), 0)
    # Corrupt all other shards so that reading any of them would fail the batch.
    for file in tmp_path.glob("new_blocks/*/shard=*/*.parquet"):
        if file.parent.name != "shard=22-2020":
            file.write_bytes(b"not Parquet")
    batch_df = make_batch(["22"], [days[2], date(2020, 6, 2)])
    job.handle_batch(batch_df, 1)
    store = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.last_addition("new_blocks"), "datemut") == [
        (date(2020, 6, 2),)
    ]
    pruned_history_df = job.feed.near(
        store, batch_df.selectExpr("date_mutation AS datemut", "'22' AS coddep")
    )
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(datemut,2020-06-01)" in get_executed_plan(
            pruned_history_df
        )


def test_national_batch_prunes_registry_history_by_year(spark, tmp_path):
    def make_batch(year: int):
        common_fields = {
            "reference_document": f"{year}P00001",
            "date_mutation": date(year, 6, 1),
        }
        return staged(
            spark,
            [
                make_line(**common_fields, code_service_ch=code, code_departement=code)
                for code in ("22", "29")
            ],
        )

    job = SaleUpsert(spark, "", str(tmp_path), make_code_lists(spark)["sale_natures"])
    job.handle_batch(make_batch(2019), 0)
    # Corrupt the history so that reading it would fail the batch.
    assert [
        file.write_bytes(b"not Parquet")
        for file in tmp_path.glob("offers_by_*/*/*/*.parquet")
    ]
    job.handle_batch(make_batch(2020), 1)
    assert job.current().count() == 4


def test_raw_files_are_ingested_and_validated_across_failure_and_restarts(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"

    def restart_job() -> RawDeliveries:
        job = RawDeliveries(
            spark,
            str(landing_dir),
            str(tmp_path / "target"),
            make_code_lists(spark)["sale_natures"],
        )
        job.settings = {"spark.sql.files.maxPartitionBytes": "2000"}
        job.catch_up()
        return job

    def restart_and_collect_sales() -> list[tuple]:
        return collect_sorted_rows(
            restart_job().current(), "refdoc", "file_name", "no_ligne"
        )

    def fail_before_publishing(job, batch, store, **metadata) -> None:
        job.apply(batch, store)
        raise OSError("a failure made up for the test")

    lines_without_department = [make_line(code_departement=None)] * 50
    write_deliveries(
        landing_dir,
        **{"open 1%20": [*lines_without_department, make_line()]},
        bad=[make_line(**deed_fields("9")), "deliberately cut short"],
    )
    (landing_dir / "empty.txt").touch()
    assert restart_and_collect_sales() == [(None, "open 1%20.txt", 51)]

    write_deliveries(landing_dir, extract=[make_line(**deed_fields("1"))])
    os.utime(landing_dir / "extract.txt", (0, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RawDeliveries, "commit", fail_before_publishing)
        restart_job()
    assert restart_and_collect_sales() == [("1", "extract.txt", 1)]

    write_deliveries(landing_dir, _hidden=[make_line(**deed_fields("2"), no_plan="2")])
    assert restart_and_collect_sales() == [
        ("1", "extract.txt", 1),
        ("2", "_hidden.txt", 1),
    ]
    assert collect_sorted_rows(
        restart_job().verdicts(), "file_name", "verdict", "reason", "first_bad_line"
    ) == [
        ("_hidden.txt", "accepted", None, None),
        ("bad.txt", "malformed", "field_count", 2),
        ("empty.txt", "empty", "empty", None),
        ("extract.txt", "accepted", None, None),
        ("open 1%20.txt", "accepted", None, None),
    ]


@pytest.mark.parametrize("job", [ParcelLastSale, MonthlyActivity])
def test_state_is_stored_off_heap_in_rocksdb(spark, tmp_path, job):
    staged(spark, [make_line()]).write.parquet(f"{tmp_path}/landing/drop")
    query = job(spark, f"{tmp_path}/landing", f"{tmp_path}/target").start(
        availableNow=True
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_files_with_same_arrival_time_are_replayed_in_separate_drops(spark):
    drops_df = assign_drops_by_arrival(
        staged(spark, [make_line(file_name=name) for name in "cabb"])
    )
    assert collect_sorted_rows(drops_df, "file_name", "drop_no") == [
        ("a", 0),
        ("b", 1),
        ("b", 1),
        ("c", 2),
    ]
