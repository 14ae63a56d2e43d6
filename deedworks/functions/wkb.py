"""SQL builders and vectorized Arrow parsers for little-endian 2D well-known binary (WKB)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from deedworks.functions.projections import to_lon_lat

# WKB type codes.
POINT = 1
POLYGON = 3
MULTIPOINT = 4
MULTIPOLYGON = 6

# Sizes in bytes of a header (byte order, type, member count), a complete point, and one vertex.
_HEADER, _POINT_SIZE, _VERTEX = 9, 21, 16

SEGMENT_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def build_multi_geometry(geometry_type: int, count: str, members: str) -> str:
    """Return SQL that builds a multi-geometry from ``members``, the concatenated WKB of ``count`` geometries."""
    count_hex = ", ".join(
        f"lpad(hex(shiftright({count}, {8 * n}) & 255), 2, '0')" for n in range(4)
    )
    return (
        f"concat(X'01{geometry_type:02X}000000', unhex(concat({count_hex})), {members})"
    )


def is_single_ring(multipolygon: str) -> str:
    """Return SQL that checks whether a multipolygon is a single polygon without holes."""
    return f"(substr({multipolygon}, 6, 13) = X'01000000010300000001000000')"


def extract_members(multi_geometry: str) -> str:
    """Return SQL that strips a multi-geometry's header, leaving the concatenated WKB of its members."""
    return f"substr({multi_geometry}, {_HEADER + 1})"


def to_multipolygon(geometry: str) -> str:
    """Return SQL that promotes a polygon to a multipolygon and leaves multipolygons unchanged."""
    wrapped = build_multi_geometry(MULTIPOLYGON, "1", geometry)
    return f"if(substr({geometry}, 2, 1) = X'{POLYGON:02X}', {wrapped}, {geometry})"


def parse_point(column: str) -> Column:
    """Parse a WKB point into a struct of ``x`` and ``y``, or null if it is empty or malformed."""
    return arrow_udf(_parse_point_batch, "x double, y double")(column)


def measure_polygon(column: str) -> Column:
    """Return a struct of planar metrics for a polygon or multipolygon, or null if it is empty or malformed."""
    schema = (
        "area double, perimeter double, xmin double, ymin double, xmax double, ymax double,"
        " n_polygons bigint, n_rings bigint"
    )
    return arrow_udf(_measure_polygon_batch, schema)(column)


def extract_boundary_segments(column: str | Column) -> Column:
    """Return a geometry's boundary segments, each with its endpoints in ascending (x, y) order.

    ``side`` is 1 if the interior lies to the left of the directed segment and -1 otherwise, regardless
    of winding order, so the ``side`` values of a segment shared by two adjacent geometries sum to zero.
    """
    element_type = (
        "struct<x1: double, y1: double, x2: double, y2: double, side: bigint>"
    )
    return arrow_udf(_extract_segment_batch, f"array<{element_type}>")(column)


def to_geojson_coordinates(geometry: str, srid: str) -> Column:
    """Serialize a multipolygon's coordinates as GeoJSON in degrees, with shells counter-clockwise, holes clockwise."""
    return arrow_udf(_serialize_coordinates, "string")(geometry, srid)


class _BinaryBatch:
    """A batch of binary values, with views for reading integers and doubles at any byte offset."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, values.offset * 8
        )
        data = (data_buffer.to_pybytes() if data_buffer else b"") + bytes(_POINT_SIZE)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self._bytes = np.frombuffer(data, np.uint8)
        self.integers = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        self.doubles = np.ndarray(len(data) - 7, "<f8", data, strides=(1,))

    def is_kind(self, offsets: np.ndarray, geometry_type: int) -> np.ndarray:
        return (self._bytes[offsets] == 1) & (
            self.integers[offsets + 1] == geometry_type
        )


class _PolygonBatch(NamedTuple):
    """A batch of parsed geometries as flat arrays, each with one entry per geometry, ring or vertex."""

    readable: np.ndarray
    n_polygons: np.ndarray
    ring_outline: np.ndarray
    ring_sign: np.ndarray  # 1 for a shell, -1 for a hole
    ring_area: np.ndarray  # signed area, positive for counter-clockwise rings
    vertex_ring: np.ndarray
    x: np.ndarray
    y: np.ndarray
    successor: (
        np.ndarray
    )  # index of the next vertex in the ring; the last vertex points to itself


def _parse_point_batch(points: pa.Array) -> pa.Array:
    batch = _BinaryBatch(points)
    x = batch.doubles[batch.starts + 5]
    y = batch.doubles[batch.starts + 13]
    is_valid = (batch.ends - batch.starts == _POINT_SIZE) & batch.is_kind(
        batch.starts, POINT
    )
    return _build_struct_array(
        {"x": x, "y": y}, is_valid & np.isfinite(x) & np.isfinite(y)
    )


def _find_rings(batch: _BinaryBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each geometry's polygon count and each valid ring's geometry index, sign, offset and vertex count.

    The scan is vectorized across the batch: each iteration reads one ring from every unfinished geometry.
    """
    is_multi = (batch.ends - batch.starts >= _HEADER) & batch.is_kind(
        batch.starts, MULTIPOLYGON
    )
    n_polygons = np.where(is_multi, batch.integers[batch.starts + 5], 1).astype(
        np.int64
    )
    offsets = batch.starts + _HEADER * is_multi
    polygons_left = n_polygons.copy()
    rings_left = np.zeros_like(n_polygons)
    is_valid = np.ones(len(offsets), bool)
    ring_chunks = [np.empty((4, 0), np.int64)]
    active = np.flatnonzero(polygons_left)
    while active.size:
        starts_polygon = rings_left[active] == 0
        header_rows = active[starts_polygon]
        is_valid[header_rows] = batch.is_kind(offsets[header_rows], POLYGON)
        rings_left[header_rows] = batch.integers[offsets[header_rows] + 5]
        polygons_left[header_rows] -= 1
        offsets[header_rows] += _HEADER

        has_ring = is_valid[active] & (rings_left[active] > 0)
        ring_rows = active[has_ring]
        ring_sizes = batch.integers[offsets[ring_rows]].astype(np.int64)
        ring_chunks.append(
            np.stack(
                [
                    ring_rows,
                    2 * starts_polygon[has_ring] - 1,
                    offsets[ring_rows] + 4,
                    ring_sizes,
                ]
            )
        )
        rings_left[ring_rows] -= 1
        offsets[ring_rows] += 4 + _VERTEX * ring_sizes

        is_valid[active] &= offsets[active] <= batch.ends[active]
        active = active[
            is_valid[active] & (polygons_left[active] + rings_left[active] > 0)
        ]
    rings = np.concatenate(ring_chunks, axis=1)
    rings = rings[:, (is_valid & (offsets == batch.ends))[rings[0]] & (rings[3] > 0)]
    return n_polygons, rings[:, np.argsort(rings[0], kind="stable")]


def _parse_polygon_batch(outlines: pa.Array) -> _PolygonBatch:
    batch = _BinaryBatch(outlines)
    n_polygons, (geometry_idx, signs, ring_offsets, ring_sizes) = _find_rings(batch)
    last_idx = np.cumsum(ring_sizes) - 1
    first_idx = last_idx - ring_sizes + 1
    ring_idx = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
    vertex_idx = np.arange(len(ring_idx))
    vertex_offsets = ring_offsets[ring_idx] + _VERTEX * (
        vertex_idx - first_idx[ring_idx]
    )
    x = batch.doubles[vertex_offsets]
    y = batch.doubles[vertex_offsets + 8]

    is_finite = np.isfinite(x) & np.isfinite(y)
    is_valid = np.bincount(geometry_idx, minlength=len(outlines)) > 0
    is_valid[geometry_idx[ring_idx[~is_finite]]] = False
    is_valid[
        geometry_idx[(x[first_idx] != x[last_idx]) | (y[first_idx] != y[last_idx])]
    ] = False
    x = np.where(is_finite, x, 0.0)
    y = np.where(is_finite, y, 0.0)

    # Use coordinates relative to each ring's first vertex to avoid precision loss in the shoelace formula.
    next_idx = np.minimum(vertex_idx + 1, last_idx[ring_idx])
    dx = x - x[first_idx][ring_idx]
    dy = y - y[first_idx][ring_idx]
    areas = (
        _sum_by_group(ring_idx, dx * dy[next_idx] - dy * dx[next_idx], len(ring_sizes))
        / 2
    )
    return _PolygonBatch(
        is_valid, n_polygons, geometry_idx, signs, areas, ring_idx, x, y, next_idx
    )


def _measure_polygon_batch(outlines: pa.Array) -> pa.Array:
    batch = _parse_polygon_batch(outlines)
    n_geometries = len(outlines)
    x = batch.x
    y = batch.y
    geometry_idx = batch.ring_outline[batch.vertex_ring]

    def min_by_geometry(values: np.ndarray) -> np.ndarray:
        minimums = np.full(n_geometries, np.inf)
        np.minimum.at(minimums, geometry_idx, values)
        return minimums

    segment_lengths = np.hypot(x[batch.successor] - x, y[batch.successor] - y)
    metrics = {
        "area": _sum_by_group(
            batch.ring_outline, batch.ring_sign * np.abs(batch.ring_area), n_geometries
        ),
        "perimeter": _sum_by_group(geometry_idx, segment_lengths, n_geometries),
        "xmin": min_by_geometry(x),
        "ymin": min_by_geometry(y),
        "xmax": -min_by_geometry(-x),
        "ymax": -min_by_geometry(-y),
        "n_polygons": batch.n_polygons,
        "n_rings": np.bincount(batch.ring_outline, minlength=n_geometries),
    }
    return _build_struct_array(metrics, batch.readable)


def _extract_segment_batch(outlines: pa.Array) -> pa.Array:
    batch = _parse_polygon_batch(outlines)
    x = batch.x
    y = batch.y
    geometry_idx = batch.ring_outline[batch.vertex_ring]
    has_length = (x != x[batch.successor]) | (y != y[batch.successor])
    start = np.flatnonzero(has_length & batch.readable[geometry_idx])
    end = batch.successor[start]
    is_ascending = (x[start] < x[end]) | ((x[start] == x[end]) & (y[start] < y[end]))
    low = np.where(is_ascending, start, end)
    high = np.where(is_ascending, end, start)
    ring_side = batch.ring_sign * np.where(batch.ring_area < 0, -1, 1)
    side = ring_side[batch.vertex_ring[start]] * np.where(is_ascending, 1, -1)
    segments = pa.StructArray.from_arrays(
        [x[low], y[low], x[high], y[high], side], [*SEGMENT_ENDPOINT_COLUMNS, "side"]
    )
    offsets = np.searchsorted(geometry_idx[start], np.arange(len(outlines) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), segments)


def _serialize_coordinates(outlines: pa.Array, srids: pa.Array) -> pa.Array:
    batch = _parse_polygon_batch(outlines)
    ring_idx = batch.vertex_ring
    vertex_idx = np.arange(len(batch.x))
    ring_offsets = np.searchsorted(ring_idx, np.arange(len(batch.ring_sign) + 1))
    is_reversed = (batch.ring_sign * batch.ring_area < 0)[ring_idx]
    vertex_idx = np.where(
        is_reversed,
        ring_offsets[ring_idx] + ring_offsets[ring_idx + 1] - 1 - vertex_idx,
        vertex_idx,
    )
    lon_lat = to_lon_lat(
        srids.to_numpy()[batch.ring_outline[ring_idx]],
        batch.x[vertex_idx],
        batch.y[vertex_idx],
    )
    json_values = pa.array(np.column_stack(lon_lat).ravel().round(9)).cast(pa.string())
    shell_idx = np.flatnonzero(batch.ring_sign > 0)
    for offsets in (
        np.arange(0, len(json_values) + 1, 2),
        ring_offsets,
        np.append(shell_idx, len(batch.ring_sign)),
        np.searchsorted(batch.ring_outline[shell_idx], np.arange(len(outlines) + 1)),
    ):
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), json_values), ","
        )
        json_values = pc.binary_join_element_wise("[", joined, "]", "")
    return json_values


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups).astype(float)


def _build_struct_array(
    fields: dict[str, np.ndarray], is_valid: np.ndarray
) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(~is_valid)
    )
