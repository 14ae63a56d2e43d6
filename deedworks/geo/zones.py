"""Spatial overlay of parcels and sales with study zones of any size and shape, in Spark SQL.

A zone is the region above its lower edges minus the region above its upper edges. Within a grid cell it is
therefore a signed sum of *slabs*, each the part of the cell above a straight line: one slab per boundary
segment in the cell, plus horizontal slabs on the cell's bottom edge for the segments further south. The
intersection area of a slab and a parcel is a closed-form sum over the parcel's segments. The overlay thus
reduces to an equi-join on the grid cell and a sum, and each parcel is joined only to nearby zone segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct

from deedworks.functions.codes import get_department_srid
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.wkb import extract_boundary_segments
from deedworks.geo.shapes import join_geometries
from deedworks.operators.groups import over_cumulative_rows, over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage

GRID_SIZE_METRES = 256
MIN_OVERLAP_AREA = 0.1

_STRIP_KEYS = ["zone", "srid", "grid_x"]


def allocate_sales_to_zones(
    sales: DataFrame,
    sale_parcels: DataFrame,
    geometries: DataFrame,
    zones: DataFrame,
    keys: Sequence[str],
    min_area: float = MIN_OVERLAP_AREA,
) -> DataFrame:
    """Return the overlap area, its ``share`` of the sale and the prorated price per zone and priced sale.

    Overlaps smaller than ``min_area`` are dropped. Only outlines in the projection of the sale's department
    are used, and they are matched only to zones in the same projection.
    """
    geometries = stage(geometries.filter("geompar IS NOT NULL"), "outlines")
    parcel_areas = join_geometries(
        sale_parcels.select("idmutinvar", "idpar"), geometries, "area"
    )
    sale_keys = ["idmutinvar", "srid"]
    sale_areas = parcel_areas.groupBy(*sale_keys).agg(*aliased_exprs(area="sum(area)"))
    overlaps = _compute_overlaps(geometries, zones, keys, GRID_SIZE_METRES).drop("srid")
    sale_overlaps = null_safe_join(parcel_areas, overlaps, ["idpar"], "inner").groupBy(
        *sale_keys, "zone"
    )
    sale_overlaps = sale_overlaps.agg(
        *aliased_exprs(area_inside="sum(area_inside)")
    ).filter(col("area_inside") >= min_area)
    sale_attributes = sales.selectExpr(
        "idmutinvar",
        f"{get_department_srid('coddep')} AS srid",
        "datemut",
        "valeurfonc",
    )
    share_expr = "try_divide(area_inside, area)"
    return null_safe_join(
        sale_overlaps, sale_attributes.join(sale_areas, sale_keys), sale_keys, "inner"
    ).select(
        "srid",
        "zone.*",
        "idmutinvar",
        "datemut",
        "area_inside",
        *aliased_exprs(
            share=share_expr, price_inside=f"{share_expr} * double(valeurfonc)"
        ),
    )


def compute_zone_overlap_areas(
    geometries: DataFrame,
    zones: DataFrame,
    keys: Sequence[str],
    grid_size: float = GRID_SIZE_METRES,
) -> DataFrame:
    """Compute ``area_inside`` (possibly 0) for each parcel of the staged ``geometries`` and each nearby zone.

    A zone has ``keys``, an ``srid`` and a WKB ``outline``. It may be concave, have holes and consist of multiple
    polygons, which must not overlap; rings may have either winding order. Null, empty or unparseable zones
    match nothing. ``grid_size``, the cell width in metres, affects only performance.
    """
    return _compute_overlaps(geometries, zones, keys, grid_size).select(
        "srid", "zone.*", "idpar", "area_inside"
    )


def _compute_overlaps(
    geometries: DataFrame, zones: DataFrame, keys: Sequence[str], grid_size: float
) -> DataFrame:
    cell_size = f"{float(grid_size)}D"
    parcels = geometries
    for axis in "xy":
        cell_range = (
            f"sequence(floor({axis}min / {cell_size}), floor({axis}max / {cell_size}))"
        )
        parcels = parcels.selectExpr("*", f"explode({cell_range}) AS grid_{axis}")
    extents = parcels.groupBy("srid").agg(
        *aliased_exprs(
            west="min(grid_x)",
            east="max(grid_x)",
            south="min(grid_y) - 1",
            north="max(grid_y) + 1",
        )
    )
    segments = zones.select(
        struct(*keys).alias("zone"),
        "srid",
        inline(extract_boundary_segments("outline")),
    )
    extents = broadcast_if_small(stage(extents, "extents"))
    strips = _clip_to_strips(
        segments.hint("rebalance").join(extents, "srid"), cell_size
    )
    slabs = _build_boundary_slabs(strips, cell_size).unionByName(
        _build_interior_slabs(strips, cell_size)
    )

    cell_keys = ["srid", "grid_x", "grid_y"]
    outlines = parcels.select(
        *cell_keys, "idpar", extract_boundary_segments("geompar").alias("segments")
    )
    pairs = null_safe_join(outlines, slabs, cell_keys, "inner").selectExpr(
        "* EXCEPT (segments)", "inline(segments)"
    )
    pairs = pairs.selectExpr(
        "*", "greatest(x1, xa) AS x_from", "least(x2, xb) AS x_to"
    ).filter("x_from < x_to")
    for end in ("from", "to"):
        parcel_y, slab_y = (
            _at(f"x_{end}", *line)
            for line in (("x1", "y1", "x2", "y2"), ("xa", "ya", "xb", "yb"))
        )
        pairs = pairs.selectExpr(
            "*",
            f"{parcel_y} - {slab_y} AS over_floor_{end}",
            f"{parcel_y} - (grid_y + 1) * {cell_size} AS over_top_{end}",
        )
    area_below = f"(x_to - x_from) * ({_mean_positive_part('over_floor')} - {_mean_positive_part('over_top')})"
    return pairs.groupBy("srid", "zone", "idpar").agg(
        *aliased_exprs(area_inside=f"sum(-side * weight * {area_below})")
    )


def _clip_to_strips(segments: DataFrame, cell_size: str) -> DataFrame:
    """Clip zone segments to each grid column within the parcels' extent, giving endpoints (xa, ya) and (xb, yb)."""
    with_range = segments.selectExpr(
        "*",
        f"greatest(floor(x1 / {cell_size}), west) AS first_x",
        f"least(floor(x2 / {cell_size}), east) AS last_x",
    )
    exploded = with_range.filter("first_x <= last_x").selectExpr(
        "*", "explode(sequence(first_x, last_x)) AS grid_x"
    )
    flagged = exploded.select(
        "*",
        *aliased_exprs(
            enters=f"grid_x > floor(x1 / {cell_size})",
            leaves=f"grid_x < floor(x2 / {cell_size})",
        ),
    )
    x_bounds = aliased_exprs(
        xa=f"if(enters, grid_x * {cell_size}, x1)",
        xb=f"if(leaves, (grid_x + 1) * {cell_size}, x2)",
    )
    clipped = flagged.select("*", *x_bounds)
    line = ("x1", "y1", "x2", "y2")
    clipped = clipped.selectExpr(
        "*",
        f"if(enters, {_at('xa', *line)}, y1) AS ya",
        f"if(leaves, {_at('xb', *line)}, y2) AS yb",
    )
    grid_row_exprs = {
        f"row_{end}": f"least(greatest(floor(y{end} / {cell_size}), south), north)"
        for end in "ab"
    }
    return stage(
        clipped.select(
            *_STRIP_KEYS,
            "side",
            "enters",
            "xa",
            "ya",
            "xb",
            "yb",
            *aliased_exprs(**grid_row_exprs),
        ),
        "strips",
    )


def _build_boundary_slabs(strips: DataFrame, cell_size: str) -> DataFrame:
    """Build one slab per segment and cell, plus a horizontal slab east of where it crosses the cell's bottom edge."""
    cell_segments = strips.selectExpr("*", "explode(sequence(row_a, row_b)) AS grid_y")
    bottom = f"grid_y * {cell_size}"
    top = f"(grid_y + 1) * {cell_size}"
    for end in "ab":
        cell_segments = cell_segments.selectExpr(
            "*", f"least(greatest(y{end}, {bottom}), {top}) AS y_{end}"
        )
        crossing_x = _at(f"y_{end}", "ya", "xa", "yb", "xb")
        cell_segments = cell_segments.selectExpr(
            "*", f"if(grid_y = row_{end}, x{end}, {crossing_x}) AS x_{end}"
        )
    crossing_weight = (
        "CASE WHEN grid_y > row_a THEN -side WHEN grid_y > row_b THEN side END"
    )
    slabs_expr = f"""stack(2,
        x_a, y_a, x_b, y_b, side,
        if(grid_y > row_a, x_a, x_b), {bottom}, (grid_x + 1) * {cell_size}, {bottom}, {crossing_weight}
    ) AS (xa, ya, xb, yb, weight)"""
    return cell_segments.selectExpr(*_STRIP_KEYS, "grid_y", slabs_expr).filter(
        "weight IS NOT NULL AND xa < xb"
    )


def _build_interior_slabs(strips: DataFrame, cell_size: str) -> DataFrame:
    """Build a full-cell slab for each cell whose south-west corner is in the zone, based on crossings south of it."""
    crossings = (
        strips.filter("enters")
        .groupBy(*_STRIP_KEYS, "row_a")
        .agg(*aliased_exprs(side="sum(side)"))
    )
    row_ranges = crossings.selectExpr(
        "*",
        f"sum(side) {over_cumulative_rows(_STRIP_KEYS, 'row_a')} AS weight",
        f"lead(row_a) {over_clause(_STRIP_KEYS, 'row_a')} AS last_y",
    )
    cells = row_ranges.filter("weight != 0").selectExpr(
        *_STRIP_KEYS, "weight", "explode(sequence(row_a + 1, last_y)) AS grid_y"
    )
    bottom = f"grid_y * {cell_size}"
    return cells.select(
        "*",
        *aliased_exprs(
            xa=f"grid_x * {cell_size}",
            ya=bottom,
            xb=f"(grid_x + 1) * {cell_size}",
            yb=bottom,
        ),
    )


def _at(u: str, u1: str, v1: str, u2: str, v2: str) -> str:
    """Return SQL that linearly interpolates v at ``u`` on the line through (u1, v1) and (u2, v2)."""
    return f"({v1} + try_divide(({u} - {u1}) * ({v2} - {v1}), {u2} - {u1}))"


def _mean_positive_part(prefix: str) -> str:
    """Return SQL for the mean of max(h, 0), where h varies linearly from ``<prefix>_from`` to ``<prefix>_to``."""
    a, b = f"{prefix}_from", f"{prefix}_to"
    return f"""CASE
        WHEN least({a}, {b}) >= 0 THEN ({a} + {b}) / 2
        WHEN greatest({a}, {b}) <= 0 THEN 0
        ELSE greatest({a}, {b}) * greatest({a}, {b}) / (2 * abs({a} - {b}))
    END"""
