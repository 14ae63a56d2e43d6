"""Data-quality reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.geo.shapes import build_parcel_geometries
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.quality import conflicts, deliveries, sizing
from deedworks.quality.addresses import aggregate_sales_by_place
from deedworks.sources.tables import read_table, read_tables


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report natural keys with conflicting lines that would violate the model's unique constraints."""
    detail = Detail.NATURES | Detail.ADDRESSES | Detail.UNITS | Detail.ARTICLES
    model = SalesModel(read_table(spark, data_dir, "deed_lines"), detail=detail)
    return conflicts.find_conflicting_keys(model.lines)


def ambiguous_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispositions with more than one price, within or across deliveries."""
    return conflicts.find_conflicting_prices(
        SalesModel.from_folder(spark, data_dir, Detail.PRICES).lines
    )


def department_routing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged lines by outcome: loaded into their own or another department, superseded, or unassigned."""
    return deliveries.count_line_outcomes(read_table(spark, data_dir, "deed_lines"))


def field_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every source field of every file against the field dictionary."""
    lines_df = read_table(spark, data_dir, "deed_lines")
    return deliveries.profile_fields(
        lines_df, read_table(spark, data_dir, "field_dictionary")
    )


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each registry deed changes from one delivery to the next."""
    return deliveries.diff_deed_versions(read_table(spark, data_dir, "deed_lines"))


def reconstruction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often reconstructing sales from consecutive lines splits or merges actual deeds."""
    return deliveries.compute_block_accuracy(read_table(spark, data_dir, "deed_lines"))


def suspected_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open-data sales that were likely duplicated because a correction changed their fingerprint."""
    return conflicts.find_likely_duplicate_sales(
        SalesModel.from_folder(spark, data_dir, Detail.PRICES)
    )


def declared_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold parcels whose declared land area differs from their geometry's area by more than 25%."""
    model = SalesModel.from_folder(spark, data_dir, Detail.LAND)
    geometries_df = build_parcel_geometries(
        read_table(spark, data_dir, "parcel_shapes"), model.lines.filter("has_land")
    )
    return conflicts.find_area_mismatches(model.rows("suf"), geometries_df)


def merge_address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address variant with its canonical address and that address's sales statistics."""
    return aggregate_sales_by_place(
        SalesModel.from_folder(spark, data_dir, Detail.ADDRESSES)
    )


def approx_distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parcels, registry units and addresses in the deliveries."""
    return sizing.estimate_distinct_assets(read_table(spark, data_dir, "deed_lines"))


def approx_busiest_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the few parcels that account for a significant share of all delivered lines."""
    return sizing.find_frequent_parcels(read_table(spark, data_dir, "deed_lines"))
