"""Tests for text file directories and the table store."""

from pathlib import Path

import pytest
from deedworks.sources.store import TableStore
from tests.builders import collect_sorted_rows, staged


def _make_df(spark, *rows):
    return spark.createDataFrame(rows, "coddep string, value int")


def test_changes_are_visible_only_after_publish_and_concurrent_publish_fails(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    concurrent_store = TableStore(spark, str(tmp_path))
    store.replace("sales", _make_df(spark, ("06", 1), ("971", 2)), divide_by="coddep")
    assert "sales" not in TableStore(spark, str(tmp_path))
    store.publish(note=1)
    reopened = TableStore(spark, str(tmp_path))
    assert (collect_sorted_rows(reopened.read("sales")), reopened.notes) == (
        [("06", 1), ("971", 2)],
        {"note": 1},
    )
    with pytest.raises(FileExistsError):
        concurrent_store.publish()


def test_partition_overwrite_clears_departments_without_new_rows_and_keeps_old_files(
    spark, tmp_path
):
    old_store = TableStore(spark, str(tmp_path))
    old_store.replace(
        "sales", _make_df(spark, ("06", 1), ("22", 2), ("29", 3)), divide_by="coddep"
    )
    old_store.replace("list", spark.range(1))
    old_store.publish()
    new_store = TableStore(spark, str(tmp_path), start_empty=True)
    new_store.replace(
        "sales",
        _make_df(spark, ("22", 20)).selectExpr("*", "true AS extra"),
        divide_by="coddep",
    )
    new_store.replace("list", spark.range(2))
    new_store.inherit(old_store, except_departments=["22", "29"])
    assert collect_sorted_rows(new_store.read("sales")) == [
        ("06", 1, None),
        ("22", 20, True),
    ]
    assert new_store.unused_folders() == old_store.folders("list")
    assert Path(*old_store.folders("sales"), "coddep=29").exists()
