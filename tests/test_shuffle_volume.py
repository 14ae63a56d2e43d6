"""Tests that jobs keep shuffle volume low and return the same rows regardless of partitioning."""

import pytest
from deedworks.geo.shapes import build_parcel_geometries
from deedworks.market.tracing import match_dwellings
from deedworks.model import queries
from deedworks.model.sales_model import SalesModel
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.numbering import with_dense_ids
from deedworks.operators.shards import Shards
from deedworks.plans.resumable import build_in_groups
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table
from tests.builders import (
    make_code_lists,
    assign_line_numbers,
    parcel_id,
    piece,
    collect_sorted_rows,
    make_sale,
    staged,
    unit_fields,
    write_tables,
)
from tests.costs import measure_shuffle

NUM_SALES = 2000


@pytest.fixture(scope="module")
def houses(tmp_path_factory) -> str:
    """Write synthetic single-line sales, each with its own parcel, address, house and lot."""
    lines = [
        make_sale(n, **unit_fields(1), **piece("S"), lot_1="1", no_voie=n)
        for n in range(NUM_SALES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("houses"), deed_lines=assign_line_numbers(lines)
    )


def test_shards_are_balanced_and_hot_key_disables_sharding(spark):
    def build_shards(key_expr: str) -> tuple:
        df = spark.range(1_500_000).selectExpr(f"{key_expr} AS key")
        return Shards.by_department(df, "string(least(key % 10, 3))", "key"), df

    balanced_shards, df = build_shards("id")
    sizes = [
        size for _, size in balanced_shards.deal(df).groupBy("shard").count().collect()
    ]
    assert len(sizes) == balanced_shards.count > 1 and max(sizes) < 1.1 * min(sizes)
    assert build_shards("if(id % 2 = 0, 0, id)")[0] == Shards()


def test_concurrent_jobs_have_isolated_local_properties(spark):
    def get_and_set_property() -> str | None:
        previous_value = spark.sparkContext.getLocalProperty("claimed")
        spark.sparkContext.setLocalProperty("claimed", "yes")
        return previous_value

    assert run_concurrently(spark, *[get_and_set_property] * 40) == [None] * 40


def test_single_file_blocks_are_not_joined_back(spark, houses):
    with measure_shuffle(spark) as shuffle_metrics:
        model = SalesModel(read_table(spark, houses, "deed_lines"))
    assert model.lines.count() == NUM_SALES
    assert shuffle_metrics["rows"] < 5.5 * NUM_SALES


def test_prepared_groups_are_written_without_a_shuffle(spark, houses, tmp_path):
    build_args = (
        read_table(spark, houses, "deed_lines"),
        make_code_lists(spark)["sale_natures"],
        str(tmp_path),
    )
    assert not build_in_groups(*build_args, may_write=lambda: False)
    with measure_shuffle(spark) as shuffle_metrics:
        assert build_in_groups(*build_args)
    assert (
        TableStore(spark, str(tmp_path)).read("local").count(),
        shuffle_metrics["rows"],
    ) == (NUM_SALES, 0)


def test_nested_dense_ids_are_assigned_in_one_join(spark):
    df = spark.range(5000).selectExpr("id % 2 AS a", "nullif(id % 3, 0) AS b")
    with measure_shuffle(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            with_dense_ids(df, of_a=["a"], of_both=["a", "b"], of_b=["b"])
        )
    assert set(actual) == {
        (a, b or None, a + 1, 3 * a + b + 1, b + 1) for a in range(2) for b in range(3)
    }
    assert len(actual) == 5000 and shuffle_metrics["rows"] < 6000


def test_address_links_derive_sale_and_unit_from_lines(spark, houses):
    with measure_shuffle(spark) as shuffle_metrics:
        assert (
            len(collect_sorted_rows(queries.address_links(spark, houses)))
            == 2 * NUM_SALES
        )
    assert shuffle_metrics["rows"] < 10 * NUM_SALES


def test_dwellings_are_matched_with_low_shuffle_volume(spark, houses):
    model = SalesModel(read_table(spark, houses, "deed_lines"))
    with measure_shuffle(spark) as shuffle_metrics:
        matches = match_dwellings(model).toArrow()
    assert sorted(matches["dwelling"].to_pylist()) == [
        f"{parcel_id(n)}/1/lot 1/1" for n in range(NUM_SALES)
    ]
    assert shuffle_metrics["rows"] < 9 * NUM_SALES
