"""Tests for query plans: column pruning, and that skewed keys change neither results nor execution strategy."""

from datetime import date, timedelta

import pytest
from deedworks.model import queries
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.model.tables import TABLES
from deedworks.sources.tables import read_table
from tests.builders import (
    make_code_lists,
    deed_fields,
    get_executed_plan,
    make_line,
    assign_line_numbers,
    piece,
    unit_fields,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return the data directory and model for a skewed dataset.

    The data has one long block, one heavily duplicated block, one frequently sold parcel and one very large deed.
    """
    house = {**unit_fields(1), "lot_1": "1"}
    start_date = date(2018, 1, 1)
    indices = range(120)
    lines = [
        *(make_line(**house, **piece("S", n % 3), no_plan="1") for n in indices),
        *(
            make_line(
                **house, no_plan="2", no_disposition=1 + n % 2, valeur_fonciere="5"
            )
            for n in indices
        ),
        *(
            make_line(
                **house,
                **piece("S"),
                no_plan="3",
                date_mutation=start_date + timedelta(n)
            )
            for n in indices
        ),
        *(
            make_line(**house, **deed_fields("1"), no_plan=str(n), no_disposition=n % 7)
            for n in indices
        ),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"), deed_lines=assign_line_numbers(lines)
    )
    return data_dir, SalesModel(
        read_table(spark, data_dir, "deed_lines"),
        make_code_lists(spark),
        chunk_lines=16,
    )


@pytest.mark.parametrize("name", TABLES)
def test_base_table_plans_avoid_single_partitions_nested_loops_and_python_udfs(
    skewed, name
):
    plan = get_executed_plan(skewed[1].table(name))
    assert not [
        operator
        for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
        if operator in plan
    ]


def test_only_requested_detail_columns_are_staged(spark, given_dir):
    columns = set(
        SalesModel.from_folder(spark, given_dir, Detail.VOLUMES).lines.columns
    )
    assert "no_volume" in columns
    assert not columns & {"voie", "price", "lot_1", "unit_key", "idopendata"}


def test_selecting_one_code_prunes_scan_to_its_source_column(spark, given_dir):
    plan = get_executed_plan(queries.line_codes(spark, given_dir).select("coddep"))
    assert "ReadSchema: struct<code_departement:string>" in plan
