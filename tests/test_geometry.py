"""Tests for geometry parsing, polygon dissolve and nearest-neighbour search against brute-force results."""

import math
import random
import struct
from datetime import date, timedelta
from itertools import pairwise

import pytest
from deedworks.geo.comparables import ComparableSearch
from deedworks.geo.shapes import build_parcel_geometries, get_rejected_shapes
from tests.builders import (
    make_rectangle,
    make_dataframe,
    wkb_multipolygon,
    wkb_point,
    wkb_polygon,
    collect_sorted_rows,
)


def _signed_area(ring):
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise(ring)) / 2


def _contains_point(rings, x, y):
    edges = (
        (a, b) for ring in rings for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y)
    )
    crossings = [a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in edges]
    return sum(crossing > x for crossing in crossings) % 2 == 1


def test_geometry_measures_account_for_holes_regardless_of_winding_order(spark):
    large_x = 6_000_000.125
    clockwise = wkb_polygon(
        make_rectangle(large_x, 0, 4, 4)[::-1], make_rectangle(large_x + 1, 1)[::-1]
    )
    multipolygon = wkb_multipolygon(
        clockwise, wkb_polygon(), wkb_polygon(make_rectangle(-2, -3))
    )
    df = make_dataframe(
        spark, "parcel_shapes", [("22a", 2154, wkb_point(1.5, -2), multipolygon)]
    )
    measures = collect_sorted_rows(
        build_parcel_geometries(df),
        "x",
        "y",
        "area",
        "perimeter",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
    )
    assert measures == [(1.5, -2, 16, 24, -2, -3, large_x + 4, 4)]


def test_empty_and_malformed_wkb_parses_to_null(spark):
    square = wkb_polygon(make_rectangle(0, 0))
    # Synthetic geometries that are deliberately corrupted or empty.
    invalid_wkbs = [
        *(square[:size] for size in (0, 1, 8, 9, 12, 50)),
        *(
            wkb_polygon(),
            wkb_polygon([]),
            wkb_multipolygon(),
            wkb_multipolygon(wkb_polygon()),
            wkb_multipolygon(wkb_point(0, 0)),
        ),
        *(
            square + b"\0",
            b"\0" + square[1:],
            wkb_polygon(make_rectangle(0, 0)[:-1]),
            wkb_polygon(make_rectangle(0, math.inf)),
        ),
        *(
            struct.pack("<BII", 1, geometry_type, 2**32 - 1) + square
            for geometry_type in (3, 6)
        ),
        *(wkb_point(math.nan, math.nan), None),
    ]
    rows = [(f"22{n:02d}", 2154, wkb, wkb) for n, wkb in enumerate(invalid_wkbs)]
    rows.append(("22z", 2154, wkb_point(0, 0), square))
    actual = collect_sorted_rows(
        build_parcel_geometries(make_dataframe(spark, "parcel_shapes", rows)),
        "geomloc",
        "x",
        "geompar",
        "area",
    )
    assert actual == [(None,) * 4] * len(invalid_wkbs) + [
        (wkb_point(0, 0), 0, wkb_multipolygon(square), 1)
    ]


def test_shapes_with_missing_id_or_wrong_projection_are_rejected(spark):
    rows = [(None, 2154), ("973a", 2154), ("973b", 2972), ("22a", None), ("976a", 2154)]
    assert collect_sorted_rows(
        get_rejected_shapes(make_dataframe(spark, "parcel_shapes", rows)),
        "idpar",
        "reason",
    ) == [
        (None, "no_id"),
        ("22a", "wrong_projection"),
        ("973a", "wrong_projection"),
    ]


@pytest.mark.parametrize("crowded_sites", [12, 10_000])
def test_comparables_match_brute_force_search(spark, crowded_sites):
    rng = random.Random(5)
    locations = [(0, 0)] * 150 + [(500, 0), (-300, -400), (0, 501)] * 4
    locations += [
        rng.choices(range(-extent, extent, 10), k=2) for extent in [90, 1200] * 90
    ]
    dates = [date(2018, 1, 1) + timedelta(73 * step) for step in range(25)]
    sales = [
        (f"s{n}", rng.choice("hhhf"), 2154, float(x), float(y), rng.choice(dates))
        for n, (x, y) in enumerate(locations)
    ]
    expected = []
    for sale_id, kind, _, x, y, sale_date in sales:
        candidates = sorted(
            (
                math.sqrt((x - other_x) ** 2 + (y - other_y) ** 2),
                sale_date - other_date,
                other_id,
            )
            for other_id, other_kind, _, other_x, other_y, other_date in sales
            if other_kind == kind and 1 <= (sale_date - other_date).days <= 730
        )
        expected += [
            (sale_id, rank, other_id)
            for rank, (distance, _, other_id) in enumerate(candidates[:5], 1)
            if distance <= 500
        ]
    df = spark.createDataFrame(
        sales, ["idmutinvar", "kind", "srid", "x", "y", "datemut"]
    )
    result_df = ComparableSearch(crowded_sites=crowded_sites).run(
        df.selectExpr("*", "1D AS price_m2")
    )
    assert collect_sorted_rows(
        result_df, "idmutinvar", "place", "comparable"
    ) == sorted(expected)
