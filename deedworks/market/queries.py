"""Market report queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.market import parcels, price_levels, tracing, turnover
from deedworks.market.dwellings import read_dwellings, build_resale_pairs
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.operators.staging import new_scratch_path
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table


def _load_priced_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    model = SalesModel.from_folder(spark, data_dir, Detail.TYPES | Detail.PRICES)
    return model.with_price(model.typed_sales())


def dwelling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of exactly one house or flat, with their price per square metre."""
    return read_dwellings(spark, data_dir, with_land=True)


def commune_year_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale counts, turnover, median price and units and area sold per commune and year."""
    detail = Detail.PRICES | Detail.UNITS | Detail.LAND
    return turnover.aggregate_commune_markets(
        SalesModel.from_folder(spark, data_dir, detail)
    )


def typology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sale counts and turnover through the property type hierarchy, by department and nationally."""
    property_types = read_table(spark, data_dir, "property_types")
    return turnover.aggregate_by_property_type(
        _load_priced_typed_sales(spark, data_dir), property_types
    )


def rolling_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month sale counts and median prices per square metre for each month."""
    return price_levels.compute_rolling_trend(read_dwellings(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dwelling resale with its previous sale, holding period and price change."""
    return build_resale_pairs(read_dwellings(spark, data_dir))


def land_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcel transitions between open land, building plot and built across consecutive sales."""
    return parcels.count_land_use_changes(
        SalesModel.from_folder(spark, data_dir, Detail.LAND)
    )


def bare_land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bare land prices per square metre by land type, department and year."""
    model = SalesModel.from_folder(
        spark, data_dir, Detail.PRICES | Detail.TYPES & ~Detail.UNITS
    )
    return turnover.compute_land_prices(model.with_price(model.bare_land_sales()))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwelling sales priced below a quarter of, or above four times, their local median."""
    return price_levels.find_price_outliers(read_dwellings(spark, data_dir))


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sales by price per department and year, with their share of turnover."""
    return turnover.get_top_sales_by_price(
        SalesModel.from_folder(spark, data_dir, Detail.PRICES | Detail.UNITS)
    )


def linked_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels that are linked, directly or transitively, by being sold together."""
    return parcels.group_linked_parcels(
        SalesModel.from_folder(spark, data_dir).parcels_of_sales
    )


def trimmed_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geometric mean prices per square metre after iteratively removing outliers."""
    return price_levels.compute_trimmed_means(read_dwellings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the price per square metre, by department and nationally."""
    return price_levels.compute_price_quantiles(read_dwellings(spark, data_dir))


def trace_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match houses and flats across sales without using the registry unit ID."""
    model = SalesModel.from_folder(spark, data_dir, Detail.UNITS | Detail.LOTS)
    return tracing.publish_dwelling_matches(
        TableStore(spark, new_scratch_path(spark, "traces")), model
    ).drop("codtyploc")
