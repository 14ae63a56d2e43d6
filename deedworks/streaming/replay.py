"""Backfill a streaming job by replaying a table as a sequence of file drops."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.numbering import assign_sorted_row_numbers
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import new_scratch_path
from deedworks.sources.filesystem import Folder
from deedworks.sources.text_files import write_text_files
from deedworks.streaming.job import StreamJob

DEFAULT_NUM_DROPS = 3


def get_file_arrivals(lines: DataFrame) -> DataFrame:
    """Return each file's earliest ``received_at`` as ``arrival``."""
    return lines.groupBy("file_name").agg(*aliased_exprs(arrival="min(received_at)"))


def assign_drops_by_arrival(
    lines: DataFrame, num_drops: int = DEFAULT_NUM_DROPS
) -> DataFrame:
    """Add a ``drop_no`` that distributes whole files evenly across drops, ordered by arrival and then by name."""
    files = assign_sorted_row_numbers(
        get_file_arrivals(lines), ["arrival", "file_name"], "place", first=0
    )
    drop_no_expr = f"place * {num_drops} div {max(files.count(), 1)} AS drop_no"
    return lines.join(
        broadcast_if_small(files.selectExpr("file_name", drop_no_expr)), "file_name"
    )


def scatter_across_drops(
    lines: DataFrame, num_drops: int = DEFAULT_NUM_DROPS
) -> DataFrame:
    """Add a hash-based ``drop_no`` that spreads each file's lines across all drops in arbitrary order."""
    return lines.selectExpr("*", f"pmod(xxhash64(*), {num_drops}) AS drop_no")


def replay(
    job_factory: Callable[[SparkSession, str, str], StreamJob], df: DataFrame
) -> DataFrame:
    """Replay ``df`` through a job in ``drop_no`` order and return the job's result.

    The stream is stopped after every drop and resumed from its checkpoint for the next.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    job = job_factory(spark, f"{folder.path}/landing", f"{folder.path}/target")
    df.selectExpr(*job.fields, "drop_no").write.parquet(
        f"{folder.path}/drops", partitionBy="drop_no"
    )
    if not folder.find("drops/drop_no=*"):
        df.selectExpr(*job.fields).write.parquet(f"{folder.path}/drops/drop_no=0")
    for drop_no in sorted(
        int(name.split("=")[1]) for name in folder.find("drops/drop_no=*")
    ):
        folder.move(f"drops/drop_no={drop_no}", f"landing/drop-{drop_no}")
        job.catch_up()
    return job.current()


def replay_files(
    job_factory: Callable[[SparkSession, str, str], StreamJob], inbox_lines: DataFrame
) -> DataFrame:
    """Write archived text files to a job's landing folder in arrival order and return the job's result.

    The stream is stopped after every drop and resumed from its checkpoint for the next.
    """
    spark = inbox_lines.sparkSession
    lines = assign_drops_by_arrival(inbox_lines)
    scratch_path = new_scratch_path(spark, "replay")
    job = job_factory(spark, f"{scratch_path}/landing", f"{scratch_path}/target")
    for drop_no in range(DEFAULT_NUM_DROPS):
        write_text_files(
            lines.filter(f"drop_no = {drop_no}"),
            job.landing,
            "byte_offset",
            encode_names=True,
        )
        job.catch_up()
    return job.current()
