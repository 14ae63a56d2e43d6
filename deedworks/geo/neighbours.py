"""Parcel adjacency and land assemblies (groups of adjacent parcels sold in the same year)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.wkb import SEGMENT_ENDPOINT_COLUMNS, extract_boundary_segments
from deedworks.geo.shapes import join_geometries
from deedworks.operators.components import connected_components
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage, stage_with_metrics

_SEGMENT_KEYS = (*SEGMENT_ENDPOINT_COLUMNS, "srid")


def _explode_segments(geometries: DataFrame, *columns: str) -> DataFrame:
    return geometries.select(
        "srid", *columns, inline(extract_boundary_segments("geompar"))
    ).drop("side")


def _find_shared_segments(
    segments: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the segments shared by multiple parcels, with the min and max parcel ID of each.

    A segment normally borders at most two parcels, so min and max identify both. Overlapping polygons
    can add more; the second result lists every distinct parcel of those segments, or is None if there are none.
    """
    segment_parcels = segments.groupBy(*keys).agg(
        *aliased_exprs(
            idpar_a="min(idpar)", idpar_b="max(idpar)", crowded="count(*) > 2"
        )
    )
    shared_segments, metrics = stage_with_metrics(
        segment_parcels.filter("idpar_a < idpar_b"),
        "shared-segments",
        any_crowded="bool_or(crowded)",
    )
    if not metrics["any_crowded"]:
        return shared_segments, None
    overlap_keys = shared_segments.filter("crowded").select(*keys, "idpar_a")
    return (
        shared_segments,
        null_safe_join(segments, overlap_keys, keys, "inner").distinct(),
    )


def find_adjacent_parcels(geometries: DataFrame) -> DataFrame:
    """Return pairs of parcels that share a boundary, with the count and total length of shared segments.

    Segments are matched on exact endpoints, so only parcels that actually touch are paired.
    """
    pairs, overlap_segments = _find_shared_segments(
        _explode_segments(geometries, "idpar"), _SEGMENT_KEYS
    )
    if overlap_segments is not None:
        overlap_segments = stage(overlap_segments.drop("idpar_a"), "crowded-segments")
        left, right = (
            overlap_segments.withColumnRenamed("idpar", alias)
            for alias in ("idpar_a", "idpar_b")
        )
        overlap_pairs = left.join(right, list(_SEGMENT_KEYS)).filter(
            "idpar_a < idpar_b"
        )
        pairs = pairs.filter("NOT crowded").drop("crowded").unionByName(overlap_pairs)
    return pairs.groupBy("idpar_a", "idpar_b").agg(
        *aliased_exprs(
            n_segments="count(*)", shared_length="sum(hypot(x2 - x1, y2 - y1))"
        )
    )


def find_land_assemblies(sold_parcels: DataFrame, geometries: DataFrame) -> DataFrame:
    """Find connected groups of adjacent parcels sold in the same year across at least two sales.

    ``sold_parcels`` has one row per sale and parcel, with the sale's ``anneemut``.
    """
    sold_parcels = stage(
        sold_parcels.select("idmutinvar", "idpar", "anneemut"), "sold-parcels"
    )
    parcel_years = sold_parcels.select("idpar", "anneemut").distinct()
    parcel_shapes = stage(
        join_geometries(parcel_years, geometries, "geompar", "area"), "parcel-years"
    )

    def node_id_expr(idpar: str) -> str:
        return f"concat(anneemut, '/', {idpar})"

    pairs, overlap_segments = _find_shared_segments(
        _explode_segments(parcel_shapes, "idpar", "anneemut"),
        (*_SEGMENT_KEYS, "anneemut"),
    )
    edges = pairs.select(
        *aliased_exprs(a=node_id_expr("idpar_a"), b=node_id_expr("idpar_b"))
    )
    if overlap_segments is not None:
        edges = edges.union(
            overlap_segments.select(
                *aliased_exprs(a=node_id_expr("idpar_a"), b=node_id_expr("idpar"))
            )
        )
    components = stage(connected_components(edges), "stretches")

    def join_components(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{node_id_expr('idpar')} AS node").join(
            components, "node"
        )

    assemblies = (
        join_components(parcel_shapes)
        .groupBy("component", "anneemut")
        .agg(
            *aliased_exprs(
                stretch_id="min(idpar)", n_parcels="count(*)", area="sum(area)"
            )
        )
    )
    sale_counts = (
        join_components(sold_parcels)
        .groupBy("component", "anneemut")
        .agg(*aliased_exprs(n_sales="count(DISTINCT idmutinvar)"))
    )
    return assemblies.join(
        sale_counts.filter("n_sales > 1"), ["component", "anneemut"]
    ).select("anneemut", "stretch_id", "n_parcels", "n_sales", "area")
