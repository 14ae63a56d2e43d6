"""Queries that train and apply the models over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.learning import price_index
from deedworks.learning.segments import cluster_communes
from deedworks.learning.unit_types import predict_types, write_predictions
from deedworks.learning.valuation import train_and_score_latest_year
from deedworks.market.dwellings import read_dwellings, build_resale_pairs
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.operators.staging import new_scratch_path
from deedworks.sources.store import TableStore


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly constant-quality price index per department from repeat sales of dwellings."""
    return price_index.fit_repeat_sales_index(
        build_resale_pairs(read_dwellings(spark, data_dir))
    )


def dwelling_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest year's dwelling sales with a baseline and a price model trained on earlier years."""
    dwellings = read_dwellings(spark, data_dir, with_land=True)
    scored = train_and_score_latest_year(
        dwellings, new_scratch_path(spark, "valuation")
    )
    return scored.select(
        "idmutinvar", "kind", "coddep", "area", "price", "baseline", "estimate"
    )


def unit_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for unlabelled units, and for the latest year's labelled units as a test set."""
    predictions = predict_types(
        SalesModel.from_folder(spark, data_dir, Detail.UNITS | Detail.LOTS)
    )
    return write_predictions(
        TableStore(spark, new_scratch_path(spark, "unit-types")), predictions
    )


def commune_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five housing market segments by price level, sales volume and share of flats."""
    return cluster_communes(read_dwellings(spark, data_dir))
