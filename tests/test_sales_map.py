"""Tests for reprojecting geometries to longitude/latitude and exporting them as GeoJSON."""

import json
from datetime import date
from itertools import pairwise
from math import cos, log, pi, radians, sin, sqrt, tan

import numpy as np

from deedworks.functions.projections import to_lon_lat
from deedworks.geo.sales_map import read_bounding_boxes, write_features
from tests.builders import (
    make_rectangle,
    wkb_multipolygon,
    wkb_polygon,
    collect_sorted_rows,
)

# GRS80 ellipsoid: equatorial radius and eccentricity squared.
A, E2 = 6_378_137, 0.00669438002290


def project_to_lambert(longitude: float, latitude: float) -> tuple[float, float]:
    """Project to Lambert-93, following Snyder, "Map projections: a working manual", chapter 15."""

    def m(degrees):
        return cos(radians(degrees)) / sqrt(1 - E2 * sin(radians(degrees)) ** 2)

    def t(degrees):
        e_sin_phi = sqrt(E2) * sin(radians(degrees))
        return tan(pi / 4 - radians(degrees) / 2) / (
            (1 - e_sin_phi) / (1 + e_sin_phi)
        ) ** (sqrt(E2) / 2)

    n = log(m(44) / m(49)) / log(t(44) / t(49))
    rho, rho_0 = (
        A * m(44) / n * (t(degrees) / t(44)) ** n for degrees in (latitude, 46.5)
    )
    angle = n * radians(longitude - 3)
    return 700_000 + rho * sin(angle), 6_600_000 + rho_0 - rho * cos(angle)


def project_to_utm(
    longitude: float, latitude: float, meridian: float
) -> tuple[float, float]:
    """Project to UTM, following Snyder, chapter 8, with the meridian arc integrated numerically."""
    phi, e_prime_sq = radians(latitude), E2 / (1 - E2)
    phi_samples = np.linspace(0, phi, 10_001)
    arc = np.trapezoid(
        A * (1 - E2) / (1 - E2 * np.sin(phi_samples) ** 2) ** 1.5, phi_samples
    )
    n = A / sqrt(1 - E2 * sin(phi) ** 2)
    t = tan(phi) ** 2
    c = e_prime_sq * cos(phi) ** 2
    a = radians(longitude - meridian) * cos(phi)
    x = n * (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * e_prime_sq) * a**5 / 120
    )
    y = arc + n * tan(phi) * (a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24)
    return 500_000 + 0.9996 * x, 10_000_000 * (latitude < 0) + 0.9996 * y


def test_to_lon_lat_inverts_reference_projections():
    mainland = [(3, 46.5), (-4.5, 48.4), (9.2, 41.4), (-20, 10)]
    overseas = [
        (32620, -63, (-61.05, 14.6)),
        (2972, -51, (-53.9, 5.5)),
        (2975, 57, (55.3, -21.2)),
    ]
    srids = np.array([2154] * len(mainland) + [srid for srid, _, _ in overseas])
    projected = [project_to_lambert(*point) for point in mainland] + [
        project_to_utm(*point, meridian) for _, meridian, point in overseas
    ]
    actual = np.column_stack(to_lon_lat(srids, *np.array(projected).T))
    assert np.abs(actual - (mainland + [point for *_, point in overseas])).max() < 1e-7


def test_features_preserve_holes_and_use_geojson_winding_order(spark, tmp_path):
    x, y = 700_000, 6_600_000
    geometry = wkb_multipolygon(
        wkb_polygon(
            make_rectangle(x, y, 90, 90)[::-1], make_rectangle(x + 9, y + 9, 9, 9)
        ),
        wkb_polygon(make_rectangle(x + 99, y + 9, 9, 9)),
    )
    sales_df = spark.createDataFrame(
        [
            ('é"1', "06", date(2020, 6, 1), None, "20", 2154, geometry),
            ("2", "06", None, None, "20", 2154, None),
        ],
        "idmutinvar string, coddep string, datemut date, valeurfonc decimal(18, 2), codtypbien string,"
        " srid int, geompar binary",
    )
    write_features(sales_df, f"{tmp_path}/map")
    [file] = tmp_path.glob("map/coddep=06/part-*")
    feature = json.loads(file.read_text("utf-8"))
    assert (
        feature["properties"]["valeurfonc"] is None
        and feature["geometry"]["type"] == "MultiPolygon"
    )
    is_counterclockwise = [
        [
            sum((a[0] - b[0]) * (a[1] + b[1]) for a, b in pairwise(ring)) > 0
            for ring in rings
        ]
        for rings in feature["geometry"]["coordinates"]
    ]
    assert is_counterclockwise == [[True, False], [True]]
    assert collect_sorted_rows(
        read_bounding_boxes(spark, f"{tmp_path}/map"),
        "idmutinvar",
        "coddep",
        "west",
        "round(south, 6)",
    ) == [('é"1', "06", 3, 46.5)]
