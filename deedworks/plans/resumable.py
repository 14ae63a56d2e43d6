"""Build the main tables in groups of departments so that an interrupted run can be resumed."""

from collections.abc import Callable
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame

from deedworks.functions.expressions import sql_literal, aliased_exprs
from deedworks.model.descriptions import described
from deedworks.model.linked_lines import SaleShards
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.operators.concurrency import map_concurrently
from deedworks.operators.staging import scratch_scope
from deedworks.plans.load_log import departments_in
from deedworks.sources.store import TableStore

MAIN_TABLES = ("mutation", "disposition", "disposition_parcelle", "local")


def build_in_groups(
    staged_lines_df: DataFrame,
    sale_natures: DataFrame,
    target_path: str,
    num_groups: int = 3,
    may_write: Callable[[], bool] = lambda: True,
) -> bool:
    """Start or resume a build of the main tables in ``target_path``; return whether it is complete.

    A sale may span departments, so all rows are first computed together and persisted. Each group of
    departments is then written and published in one release, which also marks it as finished.
    Partial output is not part of any release, so a restart ignores it and rewrites that group.
    Rerunning a completed build is a no-op.

    ``may_write`` is called before each write so that the caller can stop the run early, for example
    at the end of a maintenance window. Stopping has the same effect as a crash at that point.
    """
    store = TableStore(staged_lines_df.sparkSession, target_path)
    if "pending" not in store.notes:
        store = TableStore(store.spark, target_path, start_empty=True)
        _prepare_build(store, staged_lines_df, sale_natures, num_groups)
    while store.notes["pending"]:
        group, *remaining_groups = store.notes["pending"]
        for table_name in MAIN_TABLES:
            if not may_write():
                return False
            group_df = store.read(f"prepared_{table_name}").filter(
                f"coddep IN ({', '.join(map(sql_literal, group))})"
            )
            store.append(table_name, group_df, divide_by="coddep", gathered=True)
            if not remaining_groups:
                store.forget(f"prepared_{table_name}")
        store.publish(
            pending=remaining_groups, finished=store.notes["finished"] + group
        )
    return True


def _prepare_build(
    store: TableStore,
    staged_lines_df: DataFrame,
    sale_natures: DataFrame,
    num_groups: int,
) -> None:
    detail = Detail.NATURES | Detail.PRICES | Detail.LOTS | Detail.UNITS
    with scratch_scope(store.spark):
        model = SaleShards(
            SalesModel(staged_lines_df, {"sale_natures": sale_natures}, detail)
        ).gathered()
        departments = departments_in(model.files, "explode(departments)")
        prefix = "prepared_" if departments else ""
        map_concurrently(
            store.spark,
            MAIN_TABLES,
            lambda name: store.replace(
                prefix + name, described(model.table(name)), sort_by=["coddep"]
            ),
        )
    group_size = max(1, ceil(len(departments) / num_groups))
    store.publish(
        pending=[list(group) for group in batched(departments, group_size)], finished=[]
    )


def compute_department_totals(store: TableStore) -> DataFrame:
    """Return the sale, sale parcel and unit counts and the total sale price for each department."""
    sales_df = store.read("mutation")
    dispositions_df = (
        store.read("disposition").drop("coddep").join(sales_df, "idmutinvar")
    )
    facts_df = dispositions_df.selectExpr(
        "coddep", "'disposition' AS name", "valeurfonc"
    )
    tables_by_metric = {
        "n_sales": "mutation",
        "n_sale_parcels": "disposition_parcelle",
        "n_units": "local",
    }
    for table_name in tables_by_metric.values():
        facts_df = facts_df.union(
            store.read(table_name).selectExpr("coddep", f"'{table_name}'", "NULL")
        )
    return facts_df.groupBy("coddep").agg(
        *aliased_exprs(
            **{
                metric: f"count_if(name = '{table_name}')"
                for metric, table_name in tables_by_metric.items()
            },
            total_price="CAST(sum(valeurfonc) AS decimal(28, 2))",
        )
    )
