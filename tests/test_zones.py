"""Tests for the spatial overlay of parcels and sales on zones."""

import math
import random
from datetime import date

import pytest

from deedworks.geo.shapes import build_parcel_geometries
from deedworks.geo.zones import compute_zone_overlap_areas, allocate_sales_to_zones
from deedworks.operators.staging import stage
from tests.builders import (
    make_rectangle,
    get_executed_plan,
    make_dataframe,
    wkb_multipolygon,
    wkb_polygon,
    collect_sorted_rows,
)
from tests.planar import compute_intersection_area


def make_zones_df(spark, rows):
    return spark.createDataFrame(rows, "name string, srid int, outline binary")


@pytest.mark.parametrize("metres", [2, 7.5, 1000])
def test_overlap_areas_match_brute_force_across_zone_shapes_and_grid_sizes(
    spark, metres
):
    rng = random.Random(1)

    def make_star_ring(x, y, min_radius, max_radius, num_vertices):
        polar_coords = [
            (rng.uniform(min_radius, max_radius), 2 * math.pi * n / num_vertices)
            for n in range(num_vertices)
        ]
        ring = [
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for radius, angle in polar_coords
        ]
        return [*ring, ring[0]][:: rng.choice([1, -1])]

    zones = {
        "concave with a hole": [
            [make_star_ring(0, 0, 9, 25, 30), make_star_ring(1, 0, 2, 6, 7)]
        ],
        "on grid lines": [
            [make_rectangle(-10, -10, 20, 16), make_rectangle(-4, -4, 8, 4)],
            [make_rectangle(-2, -3, 2, 1)[::-1]],
            [make_rectangle(10, 6, 4, 4)],
        ],
        "through grid corners": [[[(16, 0), (0, 16), (-16, 0), (0, -16), (16, 0)]]],
        "inside one square": [[make_rectangle(0.25, 0.25, 0.5, 0.5)]],
        "vast": [[make_rectangle(-1e12, -1e12, 2e12, 1e12 + 3)]],
        "far away": [[make_rectangle(1e6, 0)]],
    }
    points = [(rng.randint(-22, 22), rng.randint(-22, 22)) for _ in range(25)]
    parcels = [
        [make_star_ring(x, y, 3, 8, 7), make_star_ring(x, y, 1, 2, 4)]
        for x, y in points
    ]
    parcels += [[make_rectangle(x, y, rng.randint(1, 8), 4)] for x, y in points] + [
        [make_rectangle(-30, -30, 60, 60)]
    ]
    shape_rows = [
        (f"22-{n}", 2154, None, wkb_polygon(*rings)) for n, rings in enumerate(parcels)
    ]
    shapes_df = make_dataframe(spark, "parcel_shapes", shape_rows)
    zone_rows = [
        (name, 2154, wkb_multipolygon(*(wkb_polygon(*rings) for rings in polygons)))
        for name, polygons in zones.items()
    ]
    # The last zone's WKB is deliberately truncated.
    zone_rows += [
        ("elsewhere", 2975, zone_rows[0][2]),
        ("missing", 2154, None),
        ("unreadable", 2154, zone_rows[0][2][:-8]),
    ]

    overlay_df = compute_zone_overlap_areas(
        stage(build_parcel_geometries(shapes_df), "parcels"),
        make_zones_df(spark, zone_rows),
        ["name"],
        metres,
    )
    actual = {(row.name, row.idpar): row.area_inside for row in overlay_df.collect()}
    expected = {
        (name, f"22-{n}"): compute_intersection_area(polygons, [rings])
        for name, polygons in zones.items()
        for n, rings in enumerate(parcels)
    }
    assert dict.fromkeys(expected, 0) | actual == pytest.approx(expected, abs=1e-8)
    assert not [
        join_strategy
        for join_strategy in ("Cartesian", "NestedLoop")
        if join_strategy in get_executed_plan(overlay_df)
    ]


def test_sale_area_and_price_are_allocated_to_zones(spark):
    shape_rows = [
        ("22a", 2154, None, wkb_polygon(make_rectangle(0, 0, 10, 10))),
        ("22b", 2154, None, wkb_polygon(make_rectangle(500, 0, 30, 10))),
    ]
    shape_rows += [
        ("22c", 2154, None, None),
        ("974a", 2975, None, wkb_polygon(make_rectangle(0, 0, 10, 10))),
    ]
    link_rows = [("priced", idpar) for idpar, *_ in shape_rows] + [
        ("unpriced", "22a"),
        ("undrawn", "22c"),
    ]
    sale_date = date(2020, 1, 1)
    sale_rows = [
        ("priced", "22", sale_date, 1000.0),
        ("unpriced", "22", sale_date, None),
        ("undrawn", "22", sale_date, 5.0),
    ]
    zone_rows = [
        ("flood", 2154, wkb_polygon(make_rectangle(5, 0, 500, 10))),
        ("flood", 2975, wkb_polygon(make_rectangle(5, 0, 500, 10))),
        ("sliver", 2154, wkb_polygon(make_rectangle(-1, 0, 1.005, 10))),
    ]
    allocated_df = allocate_sales_to_zones(
        spark.createDataFrame(
            sale_rows, ["idmutinvar", "coddep", "datemut", "valeurfonc"]
        ),
        spark.createDataFrame(link_rows, ["idmutinvar", "idpar"]),
        build_parcel_geometries(make_dataframe(spark, "parcel_shapes", shape_rows)),
        make_zones_df(spark, zone_rows),
        ["name"],
    )
    assert collect_sorted_rows(allocated_df) == [
        (2154, "flood", "priced", sale_date, 100, 0.25, 250),
        (2154, "flood", "unpriced", sale_date, 50, 0.5, None),
    ]
