"""Tests for queries on small synthetic inputs with hand-computed results, covering nulls, ties and thresholds."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedworks.geo import queries as geo
from deedworks.market import queries as market
from deedworks.model import queries as model
from deedworks.operators import components
from tests.builders import (
    InputTables,
    make_rectangle,
    parcel_id,
    piece,
    wkb_point,
    wkb_polygon,
    make_sale,
    unit_fields,
)

JUNE = date(2020, 6, 1)
NEW_YEAR = date(2021, 1, 1)
HOUSE, FLAT = unit_fields(1), unit_fields(2)


def date_fields(day: date) -> dict:
    return {"date_mutation": day}


def offset_date_fields(days: int) -> dict:
    return date_fields(JUNE + timedelta(days))


def make_house_sales(*prices_m2: int) -> list[dict]:
    return [
        make_sale(number, 50 * price, **HOUSE)
        for number, price in enumerate(prices_m2, 1)
    ]


CHAINED_SALES_INPUT = InputTables(
    [make_sale(n, no_plan=str(n + offset)) for n in (1, 2, 3) for offset in (0, 1)]
    + [make_sale(8, no_plan="9"), make_sale(9)]
)
EXPECTED_CHAIN_GROUPS = [(parcel_id(n), parcel_id(1), 4, 3) for n in (1, 2, 3, 4)] + [
    (parcel_id(9), parcel_id(9), 1, 2)
]

# Parcels 1, 2, 5 and 6 lie in a row. Parcel 3 touches 2 at a corner and shares an edge with 5 and 6.
VILLAGE_INPUT = InputTables(
    [
        make_sale(1, **HOUSE, **piece("S")),
        make_sale(2, **piece("S")),
        make_sale(2, **HOUSE, no_plan="4"),
        make_sale(3, **piece("S"), **offset_date_fields(1)),
        make_sale(5, **piece("S"), **date_fields(NEW_YEAR)),
        make_sale(6, **piece("S")),
        make_sale(7, code_commune="9"),
    ],
    parcel_shapes=[
        *[
            (
                parcel_id(1),
                2154,
                wkb_point(5, 6),
                wkb_polygon(make_rectangle(0, 0, 10, 10)),
            )
        ]
        * 2,
        (parcel_id(2), 2154, None, wkb_polygon(make_rectangle(10, 0, 10, 10)[::-1])),
        (parcel_id(3), 2154, None, wkb_polygon(make_rectangle(20, 10, 480, 10))),
        (
            parcel_id(4),
            None,
            wkb_point(1, 1),
            wkb_polygon(make_rectangle(0, 10, 10, 10)),
        ),
        (parcel_id(5), 2154, None, wkb_polygon(make_rectangle(20, 0, 10, 10))),
        (parcel_id(6), 2154, None, wkb_polygon(make_rectangle(30, 0, 10, 10))),
    ],
)
EXPECTED_VILLAGE_STRETCHES = [(2020, parcel_id(1), 2, 2, 200.0)]


def normalise_rows(rows) -> list[str]:
    def normalise_value(value):
        return round(float(value), 9) if type(value) in (int, float, Decimal) else value

    return sorted(repr([normalise_value(value) for value in row]) for row in rows)


@pytest.mark.parametrize(
    ("grouping", "example", "expected"),
    [
        (market.linked_parcel_groups, CHAINED_SALES_INPUT, EXPECTED_CHAIN_GROUPS),
        (geo.land_assemblies, VILLAGE_INPUT, EXPECTED_VILLAGE_STRETCHES),
    ],
)
def test_connected_components_are_unchanged_with_contraction_only(
    spark, tmp_path, monkeypatch, grouping, example, expected
):
    monkeypatch.setattr(components, "FINISHING_EDGES", 0)
    assert normalise_rows(
        grouping(spark, example.write(tmp_path)).collect()
    ) == normalise_rows(expected)
