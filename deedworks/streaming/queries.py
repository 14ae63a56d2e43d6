"""Query entry points for the streaming jobs. Each replays an input table and returns the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedworks.sources.tables import read_table
from deedworks.streaming.activity import MonthlyActivity, ParcelLastSale
from deedworks.streaming.intake import FileIntake, LateLines
from deedworks.streaming.raw_deliveries import RawDeliveries
from deedworks.streaming.replay import (
    assign_drops_by_arrival,
    replay,
    replay_files,
    scatter_across_drops,
)
from deedworks.streaming.sales import NewBlocks, SaleUpsert


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_drops_by_arrival(read_table(spark, data_dir, "deed_lines"))


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally validate delivered files whose lines arrive in any order."""
    return replay(
        FileIntake, scatter_across_drops(read_table(spark, data_dir, "inbox_lines"))
    )


def stream_sale_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale table by upsert, with higher-ranked deliveries superseding earlier ones."""
    job_factory = partial(
        SaleUpsert, sale_natures=read_table(spark, data_dir, "sale_natures")
    )
    return replay(job_factory, _read_deliveries(spark, data_dir))


def stream_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the sale table, with each sale's first line, from raw text files in a landing folder."""
    job_factory = partial(
        RawDeliveries, sale_natures=read_table(spark, data_dir, "sale_natures")
    )
    return replay_files(job_factory, read_table(spark, data_dir, "inbox_lines"))


def stream_new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed of reconstructed sales, each emitted once on first delivery."""
    return replay(NewBlocks, _read_deliveries(spark, data_dir))


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transfers per department, deduplicated across deliveries."""
    return replay(MonthlyActivity, _read_deliveries(spark, data_dir))


def stream_parcel_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest and previous sale dates, handling out-of-order deeds."""
    return replay(ParcelLastSale, _read_deliveries(spark, data_dir))


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving lines per delivery and department."""
    return replay(LateLines, _read_deliveries(spark, data_dir))
