"""Tests for the stored model lifecycle: build, merge, refresh, resume and validation."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from deedworks.__main__ import main
from deedworks.model.tables import TABLES
from deedworks.plans.extracts import store_commune_sales
from deedworks.plans.resumable import build_in_groups, compute_department_totals
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table
from tests.builders import (
    make_rectangle,
    make_code_lists,
    deed_fields,
    make_line,
    piece,
    wkb_point,
    wkb_polygon,
    collect_sorted_rows,
    staged,
    unit_fields,
    write_deliveries,
    write_tables,
)


def test_full_model_build_refresh_and_append(spark, tmp_path):
    house = {**unit_fields(1), **piece("S"), "identifiant_local": "1", "lot_1": "1"}
    target = str(tmp_path / "model")
    inputs = write_tables(
        tmp_path,
        parcel_shapes=[
            ("220070000A0001", 2154, wkb_point(1, 1), wkb_polygon(make_rectangle(0, 0)))
        ],
    )
    (tmp_path / "tax_articles.csv").write_text("new|added\na|changed\n")

    def run_command(command, dir_name, lines, *options):
        main(
            [
                command,
                write_deliveries(tmp_path / dir_name, a=lines),
                target,
                "--inputs",
                inputs,
                *options,
            ]
        )
        return TableStore(spark, target)

    def collect_sales(store):
        return collect_sorted_rows(
            store.read("mutation"),
            "idmutation",
            "refdoc",
            "coddep",
            "codtypbien",
            "n_points",
        )

    initial_lines = [
        make_line(**deed_fields("1"), **house, art_cgi_2="new"),
        make_line(**deed_fields("1"), voie="SHARED"),
        make_line(**deed_fields("2"), code_departement="6", no_volume="1"),
    ]
    initial_store = run_command("build", "first", initial_lines, "--geometry")
    assert collect_sales(initial_store) == [
        (1, "2", "06", "102", 0),
        (2, "1", "22", "111", 1),
    ]
    assert set(
        collect_sorted_rows(initial_store.read("ann_cgi"), "artcgi", "libartcgi")
    ) >= {("new", "added"), ("a", "lower")}
    for table_name in TABLES:
        (table_dir,) = initial_store.folders(table_name)
        table_df = spark.read.parquet(
            *map(str, Path(table_dir).glob("coddep=*/*.parquet"))
        )
        assert all(field.metadata["comment"] for field in table_df.schema), table_name

    refresh_lines = [
        make_line(**deed_fields("3"), code_departement="06", voie=street)
        for street in (None, "SHARED")
    ]
    refreshed_store = run_command(
        "build", "second", refresh_lines, "--geometry", "--keep-other-departments"
    )
    assert collect_sales(refreshed_store) == [
        (2, "1", "22", "111", 1),
        (3, "3", "06", "221", 0),
    ]
    assert refreshed_store.read("volume").isEmpty()
    addresses = collect_sorted_rows(
        refreshed_store.read("adresse"), "idadresse", "voie", "coddep"
    )
    assert addresses == [(1, None, "06"), (2, "SHARED", "22"), (3, "SHARED", "06")]
    assert set(initial_store.folders("mutation")) < set(
        refreshed_store.folders("mutation")
    )

    resale = make_line(
        **deed_fields("4"), **house, date_mutation=date(2022, 1, 1), voie="SHARED"
    )
    amendment = make_line(**deed_fields("1"), art_cgi_1="new")
    (tmp_path / "tax_articles.csv").write_text("0|sorts first\n")
    appended_store = run_command(
        "append", "third", [*initial_lines[:2], resale, amendment]
    )
    assert collect_sales(appended_store) == [
        *collect_sales(refreshed_store),
        (4, "4", "22", "111", 1),
    ]
    assert collect_sorted_rows(
        appended_store.read("local"), "idmutation", "l_idmutsui"
    ) == [(2, ["OFFICE_4"]), (4, None)]
    assert collect_sorted_rows(
        appended_store.read("mutation_article_cgi"), "artcgi", "ordarticgi"
    ) == [("new", 1)]
    assert collect_sorted_rows(appended_store.read("ann_cgi")) == [
        ("0", "sorts first", 6),
        *collect_sorted_rows(initial_store.read("ann_cgi")),
    ]
    links = collect_sorted_rows(
        appended_store.read("adresse_dispoparc"), "idmutation", "idadresse"
    )
    assert links == [(2, 1), (2, 2), (3, 1), (3, 3), (4, 2)]


def test_interrupted_build_resumes_without_rewriting_completed_departments(
    spark, tmp_path
):
    cross_department_lines = [
        make_line(**deed_fields("1"), **unit_fields(1), code_departement=code)
        for code in ("22", "29")
    ]
    lines = staged(spark, [*cross_department_lines, make_line(code_departement="35")])
    build_args = (lines, make_code_lists(spark)["sale_natures"], str(tmp_path))
    write_counter = count()
    assert not build_in_groups(*build_args, may_write=lambda: next(write_counter) < 6)
    interrupted_store = TableStore(spark, str(tmp_path))
    assert (
        interrupted_store.notes["finished"],
        len(interrupted_store.unused_folders()),
    ) == (["22"], 2)

    assert build_in_groups(*build_args)
    completed_store = TableStore(spark, str(tmp_path))
    assert completed_store.folders("mutation")[:1] == interrupted_store.folders(
        "mutation"
    )
    assert collect_sorted_rows(compute_department_totals(completed_store)) == [
        ("22", 1, 2, 2, 1000),
        ("35", 1, 1, 0, 1000),
    ]
