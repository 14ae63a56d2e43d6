"""Query wrappers that run a job on a folder of input tables and return its stored output.

Output goes to scratch folders. To persist a model, call the jobs directly with a target path.
"""

import uuid
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from deedworks.functions.expressions import sql_array_literal, aliased_exprs
from deedworks.model.entities import total_price_expr, with_step_numbers
from deedworks.model.kept_lines import select_lines
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.model.tables import TABLES
from deedworks.operators.concurrency import map_concurrently, run_concurrently
from deedworks.operators.joins import union_all
from deedworks.operators.staging import new_scratch_path
from deedworks.plans import extracts, resumable
from deedworks.sources.filesystem import escape_glob
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_table, read_tables

# The departments of Brittany, used for the regional extracts.
_REGION_DEPARTMENTS = ("22", "29", "35", "56")


def _create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "model"))


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    store = _create_scratch_store(df.sparkSession)
    store.replace(table_name, df)
    store.publish()
    return store.read(table_name)


def _read_sale_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, "sale_natures", "tax_articles")


def resume_interrupted_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build during its second group, resume it, and return the totals per department."""
    target_path = new_scratch_path(spark, "model")
    lines_df, natures_df = read_tables(
        spark, data_dir, "deed_lines", "sale_natures"
    ).values()
    write_counter = count()
    resumable.build_in_groups(
        lines_df,
        natures_df,
        target_path,
        may_write=lambda: next(write_counter) <= len(resumable.MAIN_TABLES),
    )
    resumable.build_in_groups(lines_df, natures_df, target_path)
    return resumable.compute_department_totals(TableStore(spark, target_path))


def commune_sale_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale and commune, from a table optimized for lookups by commune."""
    model = SalesModel.from_folder(spark, data_dir, Detail.TYPES | Detail.PRICES)
    store = _create_scratch_store(spark)
    extracts.store_commune_sales(
        store, model.with_price(model.typed_sales()), model.parcels_of_sales
    )
    store.publish()
    return store.read(extracts.COMMUNE_SALES_TABLE).drop("coddep")
