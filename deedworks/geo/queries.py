"""Geospatial queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.codes import filter_with_department, with_parcel_codes
from deedworks.geo import sales_map, shapes
from deedworks.geo.comparables import ComparableSearch
from deedworks.geo.neighbours import find_adjacent_parcels, find_land_assemblies
from deedworks.market.dwellings import read_dwellings
from deedworks.model.entities import SALE_PARCEL_KEY
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.operators.shards import Shards
from deedworks.operators.staging import new_scratch_path, stage
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table


def _load_geometries(parcel_filter: DataFrame, data_dir: str) -> DataFrame:
    return shapes.build_parcel_geometries(
        read_table(parcel_filter.sparkSession, data_dir, "parcel_shapes"), parcel_filter
    )


def parcel_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each parcel's locator point, outline and measurements by department, then read them back."""
    store = TableStore(spark, new_scratch_path(spark, "shapes"))
    shapes.write_shapes(store, read_table(spark, data_dir, "parcel_shapes"))
    store.publish()
    return store.read("parcel_geometry").drop("perimeter", "n_polygons", "n_rings")


def communes_to_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cadastral geometry coverage of sold parcels for each commune.

    Superseded lines only reference parcels that also appear in retained lines, so sales need not be rebuilt.
    """
    lines = with_parcel_codes(
        filter_with_department(read_table(spark, data_dir, "deed_lines"))
    )
    parcels = lines.select("idpar").distinct()
    return shapes.coverage_by_commune(parcels, _load_geometries(parcels, data_dir))


def locate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold unit with its parcel's locator point."""
    model = SalesModel.from_folder(spark, data_dir, Detail.UNITS)
    units = model.rows("local").select("file_name", "no_ligne", "idmutinvar", "idpar")
    return shapes.join_geometries(
        units, _load_geometries(model.lines, data_dir), "geomloc", "x", "y"
    )


def locate_sale_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel of each sale clause with its locator point, outline and area."""
    model = SalesModel.from_folder(spark, data_dir)
    parcels = model.rows("disposition_parcelle").select(*SALE_PARCEL_KEY)
    return shapes.join_geometries(
        parcels, _load_geometries(model.lines, data_dir), "geomloc", "geompar", "area"
    )


def projection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projections used by each department's shapes and the number of sales affected by each."""
    model = SalesModel.from_folder(spark, data_dir, read_once=True)
    return shapes.summarize_projections(
        read_table(spark, data_dir, "parcel_shapes"), model.parcels_of_sales
    )


def parcel_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of parcels that share a boundary."""
    return find_adjacent_parcels(
        shapes.deduplicate_shapes(read_table(spark, data_dir, "parcel_shapes"))
    )


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dwelling sale, find the five nearest sales of the same type within 500 m in the prior two years."""
    dwellings = stage(read_dwellings(spark, data_dir), "dwellings")
    return ComparableSearch().run(
        shapes.join_geometries(
            dwellings, _load_geometries(dwellings, data_dir), "x", "y"
        )
    )


def land_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of adjacent parcels sold across multiple sales in the same year."""
    model = SalesModel.from_folder(spark, data_dir)
    sold_parcels = model.with_sale(model.parcels_of_sales.filter("sold"), "anneemut")
    return find_land_assemblies(sold_parcels, _load_geometries(model.lines, data_dir))
