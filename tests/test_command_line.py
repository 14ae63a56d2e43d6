"""Tests for the `check` and `watch` CLI commands on a delivery directory."""

import pytest
from pyspark.sql.streaming import StreamingQuery

from deedworks.__main__ import main
from deedworks.streaming.raw_deliveries import RawDeliveries
from tests.builders import (
    make_code_lists,
    deed_fields,
    make_line,
    collect_sorted_rows,
    write_deliveries,
)


def test_check_writes_all_verdicts_and_fails_only_on_rejected_files(spark, tmp_path):
    input_dir = write_deliveries(tmp_path / "inbox", good=[make_line()])
    main(["check", input_dir, f"{tmp_path}/first"])

    write_deliveries(tmp_path / "inbox", bad=[make_line(), "cut short for the test"])
    with pytest.raises(SystemExit, match="1 of 2 files rejected"):
        main(["check", input_dir, f"{tmp_path}/second"])
    verdicts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/second"),
        "file_name",
        "verdict",
        "first_bad_line",
    )
    assert verdicts == [("bad.txt", "malformed", 2), ("good.txt", "accepted", None)]


def test_watch_validates_existing_files_and_ingests_new_files(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    target = f"{tmp_path}/target"
    await_termination = StreamingQuery.awaitTermination
    write_deliveries(input_dir, bad=["cut short for the test"])

    def deliver_and_stop(query: StreamingQuery) -> None:
        write_deliveries(tmp_path / "upload", later=[make_line(**deed_fields("1"))])
        (tmp_path / "upload/later.txt").rename(input_dir / "later.txt")
        # The first call may return based on a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()

    await_handlers = iter([await_termination, deliver_and_stop])
    original_start = RawDeliveries.start

    def start_with_patched_await(job: RawDeliveries, **trigger) -> StreamingQuery:
        query = original_start(job, **trigger)
        if job.target == target:
            query.awaitTermination = lambda: next(await_handlers)(query)
        return query

    monkeypatch.setattr(RawDeliveries, "start", start_with_patched_await)
    main(["watch", str(input_dir), target, "--every", "1 second"])
    job = RawDeliveries(
        spark, str(input_dir), target, make_code_lists(spark)["sale_natures"]
    )
    assert collect_sorted_rows(job.current(), "refdoc", "file_name") == [
        ("1", "later.txt")
    ]
    assert collect_sorted_rows(job.verdicts(), "file_name", "verdict") == [
        ("bad.txt", "malformed"),
        ("later.txt", "accepted"),
    ]
