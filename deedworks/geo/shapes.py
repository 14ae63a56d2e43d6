"""Validate, deduplicate and decode cadastral parcel shapes, and report on their quality."""

from pyspark.sql import DataFrame

from deedworks.functions.codes import extract_department, get_department_srid
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.wkb import to_multipolygon, measure_polygon, parse_point
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import get_shard_keys
from deedworks.sources.store import TableStore

REJECTED_SHAPES_TABLE = "shapes_set_aside"

_DEPARTMENT = extract_department("idpar")
_IS_VALID_SHAPE = f"(idpar IS NOT NULL AND srid <=> {get_department_srid(_DEPARTMENT)})"

# Matches hex-encoded WKB for an empty polygon or multipolygon, or a point with NaN coordinates.
_EMPTY_WKB_PATTERN = "^(010[36]0{14}|0101000000(0{12}F8[7F]F){2})$"


def get_rejected_shapes(shapes: DataFrame) -> DataFrame:
    """Return invalid rows with a rejection ``reason``: no_id or wrong_projection."""
    reason_expr = "if(idpar IS NULL, 'no_id', 'wrong_projection') AS reason"
    return shapes.filter(f"NOT {_IS_VALID_SHAPE}").selectExpr("*", reason_expr)


def deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Keep one undecoded row per parcel in its department's projection, breaking ties by lowest WKB value."""
    min_shape_expr = """min(struct(
        geompar IS NULL AS no_outline, geompar, geomloc IS NULL AS no_locator, geomloc))"""
    deduplicated = (
        shapes.filter(_IS_VALID_SHAPE)
        .groupBy("idpar", "srid")
        .agg(*aliased_exprs(shape=min_shape_expr))
    )
    return deduplicated.selectExpr(
        "idpar", f"{_DEPARTMENT} AS coddep", "srid", "shape.geomloc", "shape.geompar"
    )


def build_parcel_geometries(
    shapes: DataFrame, parcel_filter: DataFrame | None = None
) -> DataFrame:
    """Return each parcel's locator point, multipolygon outline and measurements; null where unparseable.

    Most parcels are never sold, so pass ``parcel_filter`` to decode only the shapes with a matching ``idpar``.
    """
    if parcel_filter is not None:
        shapes = shapes.join(parcel_filter.select("idpar").distinct(), "idpar", "semi")
    return decode_shapes(shapes).drop("faults")


def decode_shapes(shapes: DataFrame) -> DataFrame:
    """Like ``build_parcel_geometries``, plus a ``faults`` array explaining why a locator or outline was nulled."""
    fault_exprs = (
        f"""CASE
            WHEN {wkb_column} IS NULL OR {parsed_column} IS NOT NULL THEN NULL
            WHEN hex({wkb_column}) RLIKE '{_EMPTY_WKB_PATTERN}' THEN 'empty_{parsed_column}'
            ELSE 'unreadable_{parsed_column}'
        END"""
        for wkb_column, parsed_column in (
            ("geomloc", "locator"),
            ("geompar", "outline"),
        )
    )
    parsed = deduplicate_shapes(shapes).select(
        "*",
        parse_point("geomloc").alias("locator"),
        measure_polygon("geompar").alias("outline"),
    )
    return parsed.selectExpr(
        "idpar",
        "coddep",
        "srid",
        "if(locator IS NULL, NULL, geomloc) AS geomloc",
        "locator.*",
        f"if(outline IS NULL, NULL, {to_multipolygon('geompar')}) AS geompar",
        "outline.*",
        f"array_compact(array({', '.join(fault_exprs)})) AS faults",
    )


def write_shapes(store: TableStore, shapes: DataFrame) -> None:
    """Write ``parcel_geometry`` partitioned by department, and rejected rows to ``REJECTED_SHAPES_TABLE``."""
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "parcel_geometry", build_parcel_geometries(shapes), divide_by="coddep"
        ),
        lambda: store.replace(REJECTED_SHAPES_TABLE, get_rejected_shapes(shapes)),
    )


def join_geometries(df: DataFrame, geometries: DataFrame, *columns: str) -> DataFrame:
    """Left join ``srid`` and ``columns`` from ``geometries`` on ``idpar``; unmatched rows get nulls."""
    return null_safe_join(
        df,
        geometries.selectExpr(*get_shard_keys(geometries, ["idpar"]), "srid", *columns),
        ["idpar"],
    )


def coverage_by_commune(parcels: DataFrame, geometries: DataFrame) -> DataFrame:
    """Count, per commune, the given distinct parcels that have a locator, an outline or no geometry row."""
    coverage = join_geometries(
        parcels.selectExpr("idpar", "left(idpar, 5) AS codinsee"),
        geometries,
        "geomloc IS NOT NULL AS has_point",
        "geompar IS NOT NULL AS has_outline",
    )
    return coverage.groupBy("codinsee").agg(
        *aliased_exprs(
            n_parcels="count(*)",
            n_with_point="count_if(has_point)",
            n_with_outline="count_if(has_outline)",
            n_missing="count_if(srid IS NULL)",
        )
    )


def summarize_projections(shapes: DataFrame, sale_parcels: DataFrame) -> DataFrame:
    """Count shapes, parcels and sales per department and SRID, and flag whether the SRID is the expected one."""
    group_keys = ("coddep", "srid")
    shape_counts = shapes.filter("idpar IS NOT NULL").groupBy("idpar", "srid").count()
    shape_counts = shape_counts.selectExpr("*", f"{_DEPARTMENT} AS coddep")
    srid_counts = shape_counts.groupBy(*group_keys).agg(
        *aliased_exprs(n_shapes="sum(count)", n_parcels="count(*)")
    )
    grouped_sales = null_safe_join(
        sale_parcels, shape_counts, ["idpar"], "inner"
    ).groupBy(*group_keys)
    sale_counts = grouped_sales.agg(
        *aliased_exprs(n_sales="count(DISTINCT idmutinvar)")
    )
    return null_safe_join(srid_counts, sale_counts, group_keys).selectExpr(
        *group_keys,
        f"{get_department_srid('coddep')} AS expected_srid",
        f"srid <=> {get_department_srid('coddep')} AS conforms",
        "n_shapes",
        "n_parcels",
        "coalesce(n_sales, 0) AS n_sales",
    )
