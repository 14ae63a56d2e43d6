"""Parcel analysis across sales: land use changes and groups of parcels sold together."""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.model.sales_model import SalesModel
from deedworks.operators.components import connected_components
from deedworks.operators.groups import over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage

# Land use states in ascending precedence; a parcel takes the highest state observed on each date.
_LAND_USE_STATES = "array('other', 'open', 'plot', 'built')"
_LAND_USE_STATE_EXPR = """CASE
    WHEN has_unit THEN 3
    WHEN nodcnt = 10 THEN 2
    WHEN nodcnt IN (1, 2, 3, 4, 5, 6, 8) THEN 1
    ELSE 0
END"""


def count_land_use_changes(model: SalesModel) -> DataFrame:
    """Count parcel transitions between open land, building plot and built across consecutive sales."""
    join_keys = ["idmutinvar", "idpar"]
    land = null_safe_join(
        model.rows("suf").select(*join_keys, "nodcnt"),
        model.parcels_of_sales,
        join_keys,
    )
    by_parcel_date = model.with_sale(land, "datemut").groupBy("idpar", "datemut")
    states = by_parcel_date.agg(
        *aliased_exprs(to_state=f"{_LAND_USE_STATES}[max({_LAND_USE_STATE_EXPR})]")
    )
    parcel_window = over_clause(["idpar"], "datemut")
    transitions = states.select(
        "*",
        *aliased_exprs(
            anneemut="year(datemut)",
            from_state=f"lag(to_state) {parcel_window}",
            days=f"datediff(datemut, lag(datemut) {parcel_window})",
        ),
    ).filter("from_state IS NOT NULL")
    with_department = transitions.join(
        model.rows("parcelle").select("idpar", "coddep"), "idpar"
    )
    return with_department.groupBy("coddep", "anneemut", "from_state", "to_state").agg(
        *aliased_exprs(
            n_moves="count(*)", n_parcels="count(DISTINCT idpar)", mean_days="avg(days)"
        )
    )


def group_linked_parcels(sale_parcels: DataFrame) -> DataFrame:
    """Group parcels into connected components, where parcels are connected if they were sold together.

    Each parcel is linked only to its sale's minimum parcel ID, which avoids a quadratic number of edges.
    """
    links = sale_parcels.select("idmutinvar", "idpar")
    anchors = links.groupBy("idmutinvar").agg(*aliased_exprs(anchor="min(idpar)"))
    edges = (
        null_safe_join(links, anchors, ["idmutinvar"])
        .groupBy("idpar", "anchor")
        .count()
    )
    edges = stage(edges, "ties")
    components = connected_components(edges.selectExpr("idpar AS a", "anchor AS b"))

    parcels = edges.groupBy("idpar").agg(
        *aliased_exprs(anchored="sum(if(idpar = anchor, count, 0))")
    )
    labelled = parcels.join(
        components.withColumnRenamed("node", "idpar"), "idpar", "left"
    )
    labelled = labelled.selectExpr(
        "idpar", "anchored", "coalesce(component, idpar) AS component"
    )
    labelled = stage(labelled, "holdings")
    group_stats = labelled.groupBy("component").agg(
        *aliased_exprs(
            group_id="min(idpar)", n_parcels="count(*)", n_sales="sum(anchored)"
        )
    )
    return null_safe_join(labelled, group_stats, ["component"]).drop(
        "anchored", "component"
    )
