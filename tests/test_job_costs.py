"""Tests that jobs use fast paths for typical rows and that the results match the general code paths."""

from datetime import date, timedelta

import pytest

from deedworks.geo.comparables import ComparableSearch
from deedworks.geo.shapes import build_parcel_geometries
from deedworks.model.entities import get_distinct_rows, with_step_numbers
from deedworks.model.kept_lines import select_lines
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.quality.addresses import resolve_canonical_addresses
from deedworks.sources.tables import read_table
from deedworks.streaming.sales import SaleUpsert
from tests.builders import (
    make_rectangle,
    make_code_lists,
    get_executed_plan,
    make_line,
    assign_line_numbers,
    parcel_id,
    piece,
    wkb_point,
    wkb_polygon,
    collect_sorted_rows,
    make_sale,
    staged,
    unit_fields,
    write_tables,
)
from tests.costs import measure_shuffle

NUM_SALES = 2000


@pytest.fixture(scope="module")
def street(tmp_path_factory) -> str:
    """Write synthetic house sales on one street, one per day, each with its own parcel and geometry."""
    house = {
        **unit_fields(1),
        **piece("S"),
        "lot_1": "1",
        "nombre_de_lots": 1,
        "voie": "DU LAC",
        "code_voie": "10",
    }
    lines = [
        make_sale(n, **house, no_voie=n, date_mutation=date(2018, 1, 1) + timedelta(n))
        for n in range(NUM_SALES)
    ]
    shapes = [
        (
            parcel_id(n),
            2154,
            wkb_point(20 * n, 900),
            wkb_polygon(make_rectangle(20 * n, 900, 9, 9)),
        )
        for n in range(NUM_SALES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("street"),
        deed_lines=assign_line_numbers(lines),
        parcel_shapes=shapes,
    )


def test_superseded_lines_are_filtered_before_shuffle(spark):
    lines = staged(
        spark,
        [make_sale(n, n, file_name=name) for name in "abcd" for n in range(NUM_SALES)],
    )
    selection = select_lines(lines)
    with measure_shuffle(spark) as shuffle_metrics:
        assert (
            collect_sorted_rows(selection.kept(["file_name"])) == [("d",)] * NUM_SALES
        )
    assert shuffle_metrics["rows"] <= 2 * NUM_SALES


def test_dropping_superseded_block_preserves_interleaved_lines(spark):
    older_lines = [make_line(no_ligne=n) for n in (-1, 63, 4097)] + [
        make_line(no_ligne=64, code_departement="29")
    ]
    selection = select_lines(
        staged(
            spark,
            older_lines + [make_line(file_name="b.txt", no_ligne=n) for n in (1, 2, 3)],
        )
    )
    expected = [("a.txt", 64), ("b.txt", 1), ("b.txt", 2), ("b.txt", 3)]
    assert collect_sorted_rows(selection.kept(["file_name", "no_ligne"])) == expected
    assert collect_sorted_rows(selection.lines.filter("NOT kept"), "no_ligne") == [
        (-1,),
        (63,),
        (4097,),
    ]


def _make_scattered_sales(spark, x_expr: str):
    date_expr = "date_add(DATE '2020-01-01', int(id * 7 % 900)) AS datemut"
    site_exprs = (
        f"double({x_expr}) AS x",
        "double(id * 11 % 9 * 100) AS y",
        "'house' AS kind",
        "2154 AS srid",
    )
    return spark.range(NUM_SALES).selectExpr(
        "string(id) AS idmutinvar", "double(id) AS price_m2", date_expr, *site_exprs
    )


def test_comparable_search_limits_shuffled_rows_in_sparse_areas(spark):
    with measure_shuffle(spark) as shuffle_metrics:
        assert (
            len(
                collect_sorted_rows(
                    ComparableSearch().run(
                        _make_scattered_sales(spark, "id % 101 * 50")
                    )
                )
            )
            > 4 * NUM_SALES
        )
    assert shuffle_metrics["rows"] < 3 * NUM_SALES


def test_comparables_are_found_across_tile_and_dense_cell_boundaries(spark):
    sales = _make_scattered_sales(
        spark, "if(id % 2 = 0, id % 5 * 100, id % 101 * 50 - 2500)"
    )
    rows = collect_sorted_rows(sales, "idmutinvar", "x", "y", "unix_date(datemut)")
    expected = []
    for sale_id, x, y, day in rows:
        candidates = [
            ((x - u) ** 2 + (y - v) ** 2, -other_day, other_id)
            for other_id, u, v, other_day in rows
            if 1 <= day - other_day <= 730
        ]
        expected += [
            (sale_id, rank, other_id)
            for rank, (sq_distance, _, other_id) in enumerate(sorted(candidates)[:5], 1)
            if sq_distance <= 500**2
        ]
    assert (
        collect_sorted_rows(
            ComparableSearch(crowded_sites=64).run(sales),
            "idmutinvar",
            "place",
            "comparable",
        )
        == expected
    )


def test_bucketing_preserves_sale_measures_and_types(spark, awkward_dir):
    model = SalesModel.from_folder(spark, awkward_dir, Detail.TYPES)
    assert collect_sorted_rows(model.bucketed().typed_sales()) == collect_sorted_rows(
        model.typed_sales()
    )


def test_batch_upsert_identifies_sales_and_rebuilds_blocks_in_one_pass(
    spark, street, tmp_path
):
    job = SaleUpsert(spark, "", str(tmp_path), make_code_lists(spark)["sale_natures"])
    with measure_shuffle(spark) as shuffle_metrics:
        job.handle_batch(read_table(spark, street, "deed_lines"), 0)
    assert job.current().count() == NUM_SALES
    assert shuffle_metrics["rows"] < 6 * NUM_SALES


def test_interleaved_sales_in_one_block_are_each_stored_once(spark, tmp_path):
    job = SaleUpsert(spark, "", str(tmp_path), make_code_lists(spark)["sale_natures"])
    interleaved_lines = [
        make_sale(1),
        make_sale(1),
        make_line(),
        make_sale(2),
        make_sale(1),
        make_line(),
        make_sale(3, no_ligne=20_000),
        make_line(no_ligne=20_001),
    ]
    job.handle_batch(staged(spark, interleaved_lines), 0)
    assert collect_sorted_rows(job.current(), "refdoc") == [
        (None,),
        ("1",),
        ("2",),
        ("3",),
    ]
    assert len(set(collect_sorted_rows(job.current(), "idopendata"))) == 1


@pytest.mark.parametrize(
    "codes", [["971", "97", "2A", "06", "98"], ["é1", "97€", "22"]]
)
def test_step_numbers_preserve_department_codes_and_sort_order(spark, codes):
    rows = [
        (f"{a}/{b}", rank, code)
        for a in codes
        for b in codes
        for rank, code in ((300, a), (300, b), (301, "00"))
    ]
    lines = spark.createDataFrame(rows, "key string, file_rank int, coddep string")
    result_df = get_distinct_rows(with_step_numbers(lines, codes), "key")
    assert collect_sorted_rows(result_df, "key", "load_step.*") == sorted(
        (f"{a}/{b}", 300, min(a, b)) for a in codes for b in codes
    )
    assert ("SortAggregate" in get_executed_plan(result_df)) == ("é1" in codes)


def test_missing_address_fields_are_imputed_once_per_street(spark, street):
    lines = SalesModel.from_folder(spark, street, Detail.ADDRESSES).lines
    with measure_shuffle(spark) as shuffle_metrics:
        assert (
            collect_sorted_rows(
                resolve_canonical_addresses(lines), "street", "n_variants"
            )
            == [("DU LAC", 1)] * NUM_SALES
        )
    assert shuffle_metrics["rows"] < 9 * NUM_SALES
