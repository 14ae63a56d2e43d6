"""Tests for reconstructing sales and their derived entities from hand-written deed lines."""

from datetime import date
from hashlib import md5

import pytest

from deedworks.functions.codes import filter_with_department
from deedworks.model.blocks import rebuild_blocks
from deedworks.model.kept_lines import select_lines
from deedworks.model.rollups import land_rollup
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.model.units import find_duplicate_risks
from deedworks.sources.tables import read_table
from tests.builders import (
    deed_fields,
    make_line,
    piece,
    collect_sorted_rows,
    staged,
    unit_fields,
)
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("chunk_lines", [1, 3, 1000])
def test_lines_are_grouped_into_blocks_by_disposition_and_price(spark, chunk_lines):
    lines_and_starts = [
        (make_line(), 1),
        (make_line(valeur_fonciere="1000"), 1),
        (make_line(code_departement="29"), 3),
        (make_line(no_disposition=2, valeur_fonciere=None), 1),
        (make_line(no_disposition=2, valeur_fonciere="0"), 1),
        (make_line(no_disposition=2, valeur_fonciere="5"), 6),
        (make_line(no_disposition=1, valeur_fonciere="5"), 7),
        (make_line(no_disposition=None), 8),
        (make_line(no_disposition=None), 9),
        (make_line(nature_mutation=None), 10),
        (make_line(nature_mutation=None), 11),
    ]
    lines, expected_starts = zip(*lines_and_starts)
    blocks = rebuild_blocks(staged(spark, lines), chunk_lines=chunk_lines)
    labelled_df = blocks.label(
        filter_with_department(staged(spark, lines)), "block_start"
    )
    assert collect_sorted_rows(labelled_df, "no_ligne", "block_start") == list(
        enumerate(expected_starts, 1)
    )
    assert blocks.longest == 4


@pytest.mark.parametrize("chunk_lines", [4, 1000])
def test_block_fingerprint_hashes_all_lines_in_order(spark, chunk_lines):
    areas = range(30, 0, -1)
    lines_df = staged(
        spark, [make_line(**piece("T", area)) for area in areas]
    ).repartition(5)
    hashes = (
        md5(f"220070000A00012020-06-011000.001$$$$$$$$T$${area}".encode())
        for area in areas
    )
    expected = md5(
        ",".join(digest.hexdigest() for digest in hashes).encode()
    ).hexdigest()
    blocks_df = rebuild_blocks(lines_df, chunk_lines=chunk_lines).table()
    assert collect_sorted_rows(blocks_df, "n_lines", "idopendata") == [(30, expected)]


def test_registry_extract_supersedes_open_data_but_duplicates_within_a_file_are_kept(
    spark,
):
    other_line = make_line(
        file_name="open.txt", no_plan="2", date_mutation=date(2023, 1, 1)
    )
    lines = [
        other_line,
        make_line(file_name="open.txt"),
        other_line,
        make_line(file_name="extract.txt", **deed_fields("1")),
    ]
    selected_df = select_lines(staged(spark, lines)).kept(
        ["no_ligne", "file_rank", "idmutinvar = idopendata"]
    )
    assert collect_sorted_rows(selected_df) == [
        (1, 2, True),
        (3, 2, True),
        (4, 1, False),
    ]


@pytest.mark.parametrize("chunk_lines", [2, 1000])
def test_identical_units_are_disambiguated_by_land_subdivision(spark, chunk_lines):
    house = unit_fields(1)
    shed = unit_fields(3)
    garden = piece("J")
    ground = piece("S")
    parcels = {
        "1": [(house, garden), (shed, garden), (house, ground), (shed, ground)],
        "2": [(shed, ground)] * 3,
        "3": [(shed, garden), (shed, garden), (shed, ground), (shed, ground)],
        "4": [(house, ground), (shed, ground)],
    }
    lines = [
        make_line(no_plan=plan, **unit, **land)
        for plan, pairs in parcels.items()
        for unit, land in pairs
    ]
    model = SalesModel(
        staged(spark, lines), detail=Detail.UNITS, chunk_lines=chunk_lines
    )
    first_lines = [
        first_line
        for _, first_line in collect_sorted_rows(
            model.unit_lines, "no_ligne", "unit_line"
        )
    ]
    assert first_lines == [1, 2, 1, 2, 5, 6, 7, 8, 9, 8, 9, 12, 13]
    assert collect_sorted_rows(
        find_duplicate_risks(model.unnumbered_unit_lines),
        "right(idpar, 1)",
        "pattern",
        "n_units",
    ) == [
        ("1", "cross_product", 2),
        ("2", "one_land_use", 3),
        ("3", "numbered", 2),
    ]


def test_units_do_not_depend_on_chunk_size_or_row_order(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "deed_lines").repartition(7)
    units_df = (
        SalesModel(lines_df, detail=Detail.UNITS, chunk_lines=3)
        .table("local")
        .drop("anneemut", "moismut")
    )
    assert_same_rows(units_df.toArrow(), run_reference_sql("unit_table", awkward_dir))


def test_identical_land_subdivisions_and_lots_beyond_the_fifth_are_counted(spark):
    many_lots = {
        "nombre_de_lots": 8,
        **{f"lot_{slot}": str(slot) for slot in range(1, 6)},
    }
    few_lots = {"nombre_de_lots": 2, "lot_1": "5", "lot_2": "6"}
    lines = [
        make_line(**piece("T", 10), **many_lots),
        make_line(**piece("T", 10), **few_lots),
        *[make_line(**piece("P", 100))] * 4,
    ]
    model = SalesModel(
        staged(spark, lines), detail=Detail.LAND | Detail.LOTS | Detail.PRICES
    )
    land_df = model.rows("suf")
    assert collect_sorted_rows(land_df, "natcult", "nbsufidt", "sterr") == [
        ("P", 2, 200),
        ("T", 1, 10),
    ]
    assert collect_sorted_rows(land_rollup(model.lines, land_df).rows, "sterr") == [
        (410,)
    ]
    assert collect_sorted_rows(
        land_rollup(model.lines, land_df, reweight=False).rows, "sterr"
    ) == [(210,)]
    assert collect_sorted_rows(model.table("disposition"), "nblot") == [(9,)]
